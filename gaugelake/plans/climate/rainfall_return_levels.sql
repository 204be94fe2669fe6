WITH years AS (
    SELECT station_id, max(value) / 10 AS wettest
    FROM plausible WHERE element = 'PRCP' GROUP BY station_id, year HAVING count(*) >= 300
),
fits AS (
    SELECT station_id, count(*)::INT AS year_count, max(wettest) AS wettest_mm,
           stddev_samp(wettest) * sqrt(6) / pi() AS scale,
           avg(wettest) - 0.5772156649015329 * scale AS location
    FROM years GROUP BY station_id HAVING count(*) >= 5
)
SELECT station_id, year_count, wettest_mm,
       location - scale * ln(ln(2)) AS level_2y_mm,
       location - scale * ln(ln(10 / 9)) AS level_10y_mm,
       location - scale * ln(ln(50 / 49)) AS level_50y_mm
FROM fits
