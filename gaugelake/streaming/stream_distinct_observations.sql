SELECT DISTINCT station_id, obs_date, element, value
FROM landed WHERE is_clean AND in_own_folder AND station_id IS NOT NULL
