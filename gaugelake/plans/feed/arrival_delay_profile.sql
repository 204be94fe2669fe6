WITH folders AS (
    SELECT folder, count(*) AS row_count, list_sort(list((arrival_date - obs_date)::INT)) AS delays,
           count(*) FILTER (epoch_us(arrived_at)
               > epoch_us(make_timestamp(year, month, 2, 6, 0, 0) + INTERVAL 1 MONTH)) AS missed
    FROM landed WHERE is_clean AND delivery = 1 GROUP BY folder
)
SELECT folder, row_count, delays[(row_count + 1) // 2] AS median_days,
       delays[(99 * row_count + 99) // 100] AS p99_days, delays[-1] AS max_days,
       missed AS missed_run_rows
FROM folders
