SELECT year, element,
       sign(sum(value)) * ((abs(sum(value)) * 20 + count(*)) // (2 * count(*))) / 100 AS avg_temp_c,
       min(value) / 10 AS min_temp_c, max(value) / 10 AS max_temp_c, count(*) AS record_count
FROM silver WHERE element IN ('TMAX', 'TMIN')
GROUP BY year, element
