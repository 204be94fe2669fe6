WITH changes AS (
    SELECT * FROM landed
    WHERE station_id IS NOT NULL AND is_tracked AND value IS NOT NULL AND year BETWEEN 2010 AND 2020
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element
                               ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT station_id, obs_date, element, value::INT AS value, NULL::BIGINT AS source_file_id
FROM daily ANTI JOIN changes USING (station_id, obs_date, element)
WHERE station_id <> ''
UNION ALL
SELECT station_id, obs_date, element, value, file_id FROM changes WHERE q_flag IS NULL
