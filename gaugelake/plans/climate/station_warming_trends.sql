WITH slopes AS (
    SELECT station_id, element, (b.mean_c - a.mean_c) / (b.year - a.year) AS slope,
           b.value_sum * a.day_count - a.value_sum * b.day_count AS exact_rise
    FROM monthly a JOIN monthly b USING (station_id, element, month)
    WHERE a.year < b.year
),
sizes AS (SELECT station_id, element, count(*)::INT AS month_count FROM monthly GROUP BY ALL)
SELECT station_id, element, month_count, count(*)::INT AS pair_count,
       (count(*) FILTER (exact_rise > 0))::INT AS rising_pairs,
       (count(*) FILTER (exact_rise < 0))::INT AS falling_pairs,
       10 * median(slope) AS slope_c_per_decade
FROM slopes JOIN sizes USING (station_id, element)
GROUP BY station_id, element, month_count HAVING count(*) >= 30
