WITH changes AS (
    SELECT *, (lag(obs_date) OVER days = obs_date - 1 AND lag(value) OVER days = value)
              IS NOT TRUE AS starts_run
    FROM daily WHERE element IN ('TMAX', 'TMIN')
    WINDOW days AS (PARTITION BY station_id, element ORDER BY obs_date)
),
runs AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY station_id, element ORDER BY obs_date) AS run
    FROM changes
)
SELECT station_id, element, min(obs_date) AS start_date, max(obs_date) AS end_date,
       count(*)::INT AS days, min(value) / 10 AS temp_c
FROM runs GROUP BY station_id, element, run HAVING count(*) >= 7
