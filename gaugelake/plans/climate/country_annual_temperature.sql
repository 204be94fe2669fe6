WITH annual AS (
    SELECT country_code, year, element,
           sign(sum(value)) * ((abs(sum(value)) * 20 + count(*)) // (2 * count(*))) AS hundredths,
           count(DISTINCT station_id) AS station_count, count(*) AS record_count
    FROM silver WHERE element IN ('TMAX', 'TMIN') AND station_id IS NOT NULL
    GROUP BY country_code, year, element
)
SELECT a.country_code, a.year, a.element, country_name, a.hundredths / 100 AS avg_temp_c,
       (a.hundredths - p.hundredths) / 100 AS change_c, a.station_count, a.record_count
FROM annual a
LEFT JOIN annual p ON p.country_code = a.country_code AND p.element = a.element
                  AND p.year = a.year - 1
LEFT JOIN countries c ON c.country_code = a.country_code
