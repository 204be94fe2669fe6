SELECT station_id, obs_date, element, 'out_of_range' AS check_name, value::INT AS value
FROM (FROM daily EXCEPT FROM plausible)
UNION ALL
SELECT station_id, obs_date, 'TMIN', 'min_above_max', low.value::INT
FROM daily low JOIN daily high USING (station_id, obs_date)
WHERE low.element = 'TMIN' AND high.element = 'TMAX' AND low.value > high.value
UNION ALL
SELECT d.station_id, d.obs_date, d.element, 'spike', d.value::INT
FROM daily d
JOIN daily p ON p.station_id = d.station_id AND p.element = d.element
            AND p.obs_date = d.obs_date - 1
JOIN daily n ON n.station_id = d.station_id AND n.element = d.element
            AND n.obs_date = d.obs_date + 1
WHERE d.element IN ('TMAX', 'TMIN')
  AND (d.value >= greatest(p.value, n.value) + 200 OR d.value <= least(p.value, n.value) - 200)
