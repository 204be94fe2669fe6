SELECT country_code, element,
       (row_number() OVER (PARTITION BY country_code, element
                           ORDER BY if(element = 'TMIN', value, -value), obs_date, station_id))::INT
           AS day_rank,
       station_id, obs_date, value / if(element = 'SNOW', 1, 10) AS amount
FROM daily WHERE if(element IN ('TMAX', 'TMIN'), value BETWEEN -900 AND 600, value > 0)
QUALIFY day_rank <= 10
