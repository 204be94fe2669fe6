WITH normals AS (
    SELECT station_id, element, month, avg(mean_c) AS normal_c, count(*)::INT AS normal_years
    FROM monthly GROUP BY ALL HAVING count(*) >= 3
)
SELECT station_id, element, year, month, mean_c, normal_c, normal_years,
       mean_c - normal_c AS anomaly_c
FROM monthly JOIN normals USING (station_id, element, month)
