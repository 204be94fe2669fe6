WITH totals AS (
    SELECT count(*) AS rows_read, (SELECT count(*) FROM silver) AS rows_kept,
           count(*) FILTER (obs_date IS NULL) AS bad_date,
           count(*) FILTER (year NOT BETWEEN 2010 AND 2019) AS out_of_range,
           count(*) FILTER (q_flag <> '') AS failed_qc,
           count(*) FILTER (value IS NULL) AS no_value,
           count(*) FILTER (coalesce(element, '') NOT IN ('TMAX', 'TMIN', 'PRCP', 'SNOW'))
               AS untracked_element
    FROM dated
)
SELECT rows_read, rows_kept, rows_read - rows_kept AS rows_filtered,
       ((2000 * rows_filtered + rows_read) // (2 * greatest(rows_read, 1))) / 10 AS pct_filtered,
       bad_date, out_of_range, failed_qc, no_value, untracked_element,
       (SELECT count(*) FROM silver WHERE station_id IS NULL) AS kept_without_station
FROM totals
