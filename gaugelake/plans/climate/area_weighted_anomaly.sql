WITH anomalies AS (
    SELECT *, mean_c - avg(mean_c) OVER same_month AS anomaly_c
    FROM monthly
    WINDOW same_month AS (PARTITION BY station_id, element, month)
    QUALIFY count(*) OVER same_month >= 3
),
cells AS (
    SELECT year, month, element, floor(latitude / 5) * 5 + 2.5 AS centre, floor(longitude / 5),
           avg(anomaly_c) AS anomaly_c, count(*) AS stations
    FROM anomalies JOIN placed USING (station_id)
    WHERE latitude < 90 AND longitude < 180 GROUP BY ALL
)
SELECT year, month, element,
       sum(anomaly_c * cos(radians(centre))) / sum(cos(radians(centre))) AS anomaly_c,
       count(*) AS cell_count, sum(stations)::BIGINT AS station_count
FROM cells GROUP BY year, month, element
