WITH reports AS (
    SELECT *, coalesce(nullif(s_flag, ''), 'none') AS source,
           count(*) OVER (PARTITION BY year, source, element, q_flag) AS flag_count
    FROM dated WHERE year BETWEEN 2010 AND 2019 AND element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW')
)
SELECT year, source, element, count(*) AS row_count, count(*) FILTER (q_flag <> '') AS failed_count,
       failed_count / row_count AS failure_rate, count(*) FILTER (value IS NULL) AS missing_count,
       first(q_flag ORDER BY flag_count DESC, q_flag) FILTER (q_flag <> '') AS top_flag
FROM reports GROUP BY year, source, element
