WITH thresholds AS (
    SELECT station_id, list_sort(list(value))[(9 * count(*) + 9) // 10] AS threshold
    FROM daily WHERE element = 'TMAX' GROUP BY station_id HAVING count(*) >= 365
),
hot AS (
    SELECT *,
           obs_date - (row_number() OVER (PARTITION BY station_id ORDER BY obs_date))::INT AS wave
    FROM daily JOIN thresholds USING (station_id) WHERE element = 'TMAX' AND value > threshold
)
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS days,
       threshold / 10 AS threshold_c, max(value) / 10 AS peak_c,
       first(obs_date ORDER BY value DESC, obs_date) AS peak_date,
       sum(value - threshold) / 10 AS excess_c
FROM hot GROUP BY station_id, threshold, wave HAVING count(*) >= 3
