WITH days AS (
    SELECT station_id, obs_date, value,
           if(latitude >= -90 AND latitude < 0, obs_date - INTERVAL 6 MONTHS, obs_date) AS shifted
    FROM plausible LEFT JOIN stations USING (station_id) WHERE element = 'TMIN'
)
SELECT station_id, year(shifted)::INT AS season_year, count(*)::INT AS days_reported,
       max(obs_date) FILTER (value < 0 AND month(shifted) <= 7) AS last_spring_frost,
       min(obs_date) FILTER (value < 0 AND month(shifted) > 7) AS first_autumn_frost,
       (first_autumn_frost - last_spring_frost - 1)::INT AS frost_free_days
FROM days GROUP BY station_id, season_year HAVING count(*) >= 300
