WITH names AS (
    SELECT unnest(['station_id', 'obs_date', 'element', 'value',
                   'm_flag', 'q_flag', 's_flag', 'obs_time']) AS column_name
),
counts AS (
    SELECT column_name, text, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_observations)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (text = ''), 0)::BIGINT AS empty_count,
       count(text) AS distinct_count,
       min(length(text))::INT AS min_length, max(length(text))::INT AS max_length,
       first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count
FROM names LEFT JOIN counts USING (column_name) GROUP BY column_name
