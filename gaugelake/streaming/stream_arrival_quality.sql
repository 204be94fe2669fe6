SELECT arrival_date, count(DISTINCT file_id) AS file_count, count(*) AS rows_read,
       count(*) FILTER (is_clean AND in_own_folder) AS rows_kept,
       count(*) FILTER (is_clean AND NOT in_own_folder) AS rows_misrouted,
       count(*) FILTER (NOT is_clean) AS rows_unclean, rows_kept < rows_read / 2 AS alert
FROM landed GROUP BY arrival_date
