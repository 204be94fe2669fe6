WITH spans AS (
    SELECT station_id, count(*) AS n, min(obs_date) AS first_date, max(obs_date) AS last_date
    FROM silver WHERE station_id IS NOT NULL GROUP BY station_id
)
SELECT coalesce(r.station_id, s.station_id) AS station_id,
       CASE WHEN s.station_id IS NULL THEN 'unlisted' WHEN r.station_id IS NULL THEN 'silent'
            ELSE 'matched' END AS status,
       coalesce(n, 0) AS record_count, first_date, last_date, station_name, country_name
FROM spans r
FULL JOIN stations s ON r.station_id = s.station_id
LEFT JOIN countries ON country_code = left(coalesce(r.station_id, s.station_id), 2)
