WITH readings AS (
    SELECT 'row' AS kind, year, element, value::BIGINT AS value FROM silver
    UNION ALL
    SELECT 'day', year, element, value FROM plausible WHERE station_id <> ''
),
means AS (
    SELECT kind, year, element, count(*) AS n,
           sum(value * if(element = 'SNOW', 10, 1)) AS tenths,
           sign(tenths) * ((abs(tenths) * 20 + n) // (2 * n)) AS hundredths
    FROM readings GROUP BY kind, year, element
)
SELECT year, element, r.n AS record_count, coalesce(d.n, 0) AS station_days,
       r.hundredths / 100 AS row_mean, d.hundredths / 100 AS daily_mean,
       (r.hundredths - d.hundredths) / 100 AS bias
FROM (FROM means WHERE kind = 'row') r
LEFT JOIN (FROM means WHERE kind = 'day') d USING (year, element)
