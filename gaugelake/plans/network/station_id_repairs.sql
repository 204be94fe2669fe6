SELECT station_id, upper(trim(station_id, ' ')) AS registered_id,
       station_id LIKE ' %' OR station_id LIKE '% ' AS is_padded,
       station_id <> upper(station_id) AS is_lower_case,
       count(*) AS record_count, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM silver
WHERE station_id NOT IN (SELECT station_id FROM stations)
  AND upper(trim(station_id, ' ')) IN (SELECT station_id FROM stations)
GROUP BY station_id
