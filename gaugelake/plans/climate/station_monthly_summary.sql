SELECT station_id, year, month,
       avg(value) FILTER (element = 'TMAX') / 10 AS mean_tmax_c,
       max(value) FILTER (element = 'TMAX') / 10 AS highest_tmax_c,
       avg(value) FILTER (element = 'TMIN') / 10 AS mean_tmin_c,
       min(value) FILTER (element = 'TMIN') / 10 AS lowest_tmin_c,
       sum(value) FILTER (element = 'PRCP') / 10 AS prcp_mm,
       (sum(value) FILTER (element = 'SNOW'))::DOUBLE AS snow_mm,
       (count(*) FILTER (element = 'TMAX'))::INT AS tmax_days,
       (count(*) FILTER (element = 'TMIN'))::INT AS tmin_days,
       (count(*) FILTER (element = 'PRCP'))::INT AS prcp_days,
       (count(*) FILTER (element = 'SNOW'))::INT AS snow_days,
       first(obs_date ORDER BY value DESC, obs_date) FILTER (element = 'PRCP' AND value > 0)
           AS wettest_date
FROM daily GROUP BY station_id, year, month
