SELECT station_id,
       if(latitude >= -90 AND latitude < 0, year, year(obs_date - INTERVAL 6 MONTHS))::INT
           AS season_year,
       min(obs_date) AS first_snow, max(obs_date) AS last_snow, count(*)::INT AS snow_days,
       sum(value)::BIGINT AS total_mm, max(value)::INT AS max_mm
FROM daily LEFT JOIN stations USING (station_id)
WHERE element = 'SNOW' AND value > 0 GROUP BY station_id, season_year
