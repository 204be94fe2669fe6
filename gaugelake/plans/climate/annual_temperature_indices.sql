WITH pairs AS (
    SELECT station_id, year, high.value AS tmax, low.value AS tmin,
           (high.value + low.value) / 20 AS mean_c
    FROM daily high JOIN daily low USING (station_id, year, obs_date)
    WHERE high.element = 'TMAX' AND low.element = 'TMIN' AND low.value <= high.value
)
SELECT station_id, year, count(*)::INT AS paired_days,
       (count(*) FILTER (tmin < 0))::INT AS frost_days,
       (count(*) FILTER (tmax < 0))::INT AS ice_days,
       (count(*) FILTER (tmax > 250))::INT AS summer_days,
       (count(*) FILTER (tmin > 200))::INT AS tropical_nights,
       sum(greatest(18 - mean_c, 0)) AS heating_degree_days,
       sum(greatest(mean_c - 18, 0)) AS cooling_degree_days,
       avg(tmax - tmin) / 10 AS mean_range_c
FROM pairs GROUP BY station_id, year
