WITH files AS (
    SELECT file_id, folder, delivery, min(arrived_at) AS arrived_at, count(*) AS line_count,
           list((line_no, line_text) ORDER BY line_no) AS content
    FROM landing_lines GROUP BY file_id, folder, delivery
),
kept AS (
    SELECT file_id, folder, delivery, count(*) AS n
    FROM landed WHERE is_clean AND in_own_folder GROUP BY ALL
)
SELECT file_id, folder, delivery,
       first(file_id) OVER (PARTITION BY folder, delivery, content ORDER BY arrived_at, file_id)
           AS original_file_id,
       line_count, coalesce(n, 0) AS rows_doubled
FROM files LEFT JOIN kept USING (file_id, folder, delivery)
QUALIFY file_id <> original_file_id
