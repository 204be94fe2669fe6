WITH counts AS (
    SELECT country_code, year, month, count(*) AS n
    FROM silver WHERE station_id IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT country_code, (2010 + i // 12)::INT AS year, (1 + i % 12)::INT AS month
    FROM (SELECT country_code, unnest(range(120)) AS i FROM counts GROUP BY country_code)
),
compared AS (
    SELECT country_code, year, month, coalesce(n, 0) AS row_count,
           lag(coalesce(n, 0)) OVER (PARTITION BY country_code, month ORDER BY year) AS prior_count
    FROM calendar LEFT JOIN counts USING (country_code, year, month)
)
SELECT *, CASE WHEN coalesce(prior_count, 0) = 0 THEN 'no_baseline'
               WHEN row_count = 0 THEN 'missing'
               WHEN row_count < prior_count / 2 THEN 'low'
               WHEN row_count > prior_count * 2 THEN 'high'
               ELSE 'ok' END AS status
FROM compared
