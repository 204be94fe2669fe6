WITH periods AS (
    SELECT file_id, folder, printf('%04d-%02d', year, month) AS period, in_own_folder,
           count(*) AS lines
    FROM landed WHERE obs_date IS NOT NULL GROUP BY ALL
)
SELECT file_id, folder, sum(lines)::BIGINT AS dated_lines,
       (sum(lines) FILTER (NOT in_own_folder))::BIGINT AS misrouted_lines,
       first(period ORDER BY lines DESC, period) AS main_period,
       NOT first(in_own_folder ORDER BY lines DESC, period) AS wrong_folder
FROM periods GROUP BY file_id, folder HAVING misrouted_lines > 0
