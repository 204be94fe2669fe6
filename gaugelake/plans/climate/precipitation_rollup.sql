WITH grains AS (
    SELECT *, value::BIGINT * if(element = 'SNOW', 10, 1) AS tenths,
           unnest(['month', 'year', 'country', 'total']) AS grain
    FROM silver WHERE element IN ('PRCP', 'SNOW')
)
SELECT element, grain,
       if(grain = 'total', 'ALL', coalesce(country_code, 'unknown')) AS country_code,
       if(grain IN ('month', 'year'), year, 0) AS year, if(grain = 'month', month, 0) AS month,
       sum(tenths) / 10 AS total_mm,
       sign(sum(tenths)) * ((abs(sum(tenths)) * 20 + count(*)) // (2 * count(*))) / 100 AS avg_mm,
       count(DISTINCT station_id) AS station_count, count(*) AS record_count
FROM grains GROUP BY 1, 2, 3, 4, 5
