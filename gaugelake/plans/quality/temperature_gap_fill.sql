WITH steps AS (
    SELECT *, lead(obs_date) OVER days - obs_date AS span, lead(value) OVER days AS next_value
    FROM daily WHERE element IN ('TMAX', 'TMIN')
    WINDOW days AS (PARTITION BY station_id, element ORDER BY obs_date)
)
SELECT station_id, element, obs_date, value / 10 AS temp_c, false AS is_filled FROM steps
UNION ALL
SELECT station_id, element, obs_date + k::INT,
       (value * (span - k) + next_value * k) / span / 10, true
FROM (SELECT *, unnest(range(1, span)) AS k FROM steps WHERE span <= 4)
