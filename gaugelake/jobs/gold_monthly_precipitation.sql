SELECT year, month, element, sum(tenths) / 10 AS total_mm,
       sign(sum(tenths)) * ((abs(sum(tenths)) * 20 + count(*)) // (2 * count(*))) / 100 AS avg_mm,
       count(DISTINCT station_id) AS station_count, count(*) AS record_count
FROM (SELECT *, value::BIGINT * if(element = 'SNOW', 10, 1) AS tenths FROM silver)
WHERE element IN ('PRCP', 'SNOW')
GROUP BY year, month, element
