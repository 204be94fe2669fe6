SELECT station_id, obs_date, country_code, tmax / 10 AS tmax_c, tmin / 10 AS tmin_c,
       (tmax + tmin) / 20 AS tmean_c, (tmax - tmin) / 10 AS range_c,
       prcp / 10 AS prcp_mm, snow::DOUBLE AS snow_mm
FROM daily PIVOT (max(value) FOR element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW'))
