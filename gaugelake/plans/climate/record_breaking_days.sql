WITH signed AS (
    SELECT *, if(element = 'TMIN', -value, value) AS severity,
           dense_rank() OVER (PARTITION BY station_id, element, month ORDER BY year) - 1
               AS earlier_years
    FROM daily WHERE element <> 'SNOW'
),
records AS (
    SELECT * FROM signed
    QUALIFY (severity <= max(severity) OVER (
        PARTITION BY station_id, element, month ORDER BY obs_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE
)
SELECT station_id, element, obs_date, value / 10 AS amount,
       lag(value) OVER days / 10 AS previous_record, lag(obs_date) OVER days AS previous_date
FROM records
WINDOW days AS (PARTITION BY station_id, element, month ORDER BY obs_date)
QUALIFY earlier_years >= 3
