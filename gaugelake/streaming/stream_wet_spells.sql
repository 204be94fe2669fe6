WITH wet AS (
    SELECT station_id, obs_date, max(value) AS tenths,
           obs_date - (row_number() OVER (PARTITION BY station_id ORDER BY obs_date))::INT AS spell
    FROM landed
    WHERE is_clean AND delivery = 1 AND element = 'PRCP' AND year = 2020 AND station_id IS NOT NULL
    GROUP BY station_id, obs_date HAVING max(value) >= 10
)
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS days,
       sum(tenths) / 10 AS total_mm
FROM wet GROUP BY station_id, spell HAVING count(*) >= 2
