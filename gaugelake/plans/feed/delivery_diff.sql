WITH folders AS (
    SELECT folder, min(delivery) AS lowest, max(delivery) AS highest
    FROM landing_lines GROUP BY folder
),
sides AS (
    SELECT station_id, obs_date, element,
           max(value) FILTER (delivery = lowest) AS old_value,
           max(value) FILTER (delivery = highest) AS new_value
    FROM landed JOIN folders USING (folder)
    WHERE is_clean AND in_own_folder AND station_id IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
               ELSE 'changed' END AS change_type
FROM sides WHERE old_value IS DISTINCT FROM new_value
