SELECT station_id, element, obs_date, value,
       count(*) OVER (PARTITION BY station_id, element) AS reports_seen
FROM landed WHERE is_clean AND station_id IS NOT NULL AND obs_date <= arrival_date
QUALIFY row_number() OVER (PARTITION BY station_id, element
                           ORDER BY obs_date DESC, arrived_at DESC, file_id DESC, line_no DESC) = 1
