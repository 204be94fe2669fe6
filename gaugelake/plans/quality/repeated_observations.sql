SELECT station_id, obs_date, element, count(*) AS row_count,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
       coalesce(list_sort(list(DISTINCT s_flag) FILTER (s_flag <> '')), []) AS sources
FROM silver WHERE station_id IS NOT NULL
GROUP BY station_id, obs_date, element HAVING count(*) > 1
