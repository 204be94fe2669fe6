WITH records AS (
    SELECT station_id, element, month, if(element = 'TMIN', min(value), max(value)) AS record_value
    FROM silver GROUP BY station_id, element, month HAVING count(DISTINCT obs_date) >= 60
)
SELECT file_id, line_no, station_id, obs_date, element, value, record_value
FROM landed JOIN records USING (station_id, element, month)
WHERE is_clean AND year = 2020 AND if(element = 'TMIN', value < record_value, value > record_value)
