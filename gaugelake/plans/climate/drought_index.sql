WITH months AS (
    SELECT station_id, year, month, sum(value) AS total, count(*) AS days
    FROM plausible WHERE element = 'PRCP' GROUP BY ALL HAVING count(*) >= 20
),
spans AS (
    SELECT station_id, m.year, m.month, sum(e.total) / (10 * sum(e.days)) AS mm_per_day
    FROM months m JOIN months e USING (station_id)
    WHERE (m.year - e.year) * 12 + m.month - e.month BETWEEN 0 AND 2
    GROUP BY ALL HAVING count(*) = 3
),
seasons AS (
    SELECT station_id, month, avg(mm_per_day) AS normal,
           pow(avg(mm_per_day), 2) / var_samp(mm_per_day) AS shape
    FROM spans GROUP BY ALL HAVING count(*) >= 5 AND min(mm_per_day) < max(mm_per_day)
)
SELECT station_id, year, month, mm_per_day, normal AS normal_mm_per_day,
       3 * sqrt(shape) * (cbrt(mm_per_day / normal) - 1 + 1 / (9 * shape)) AS spi
FROM spans JOIN seasons USING (station_id, month)
