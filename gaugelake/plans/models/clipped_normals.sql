-- Each step carries the values that remain, until a step discards none.
WITH RECURSIVE clipping AS (
    SELECT station_id, element, month, count(*)::INT AS day_count, list(value::HUGEINT) AS kept,
           0 AS rounds
    FROM daily WHERE element IN ('TMAX', 'TMIN')
    GROUP BY station_id, element, month HAVING count(*) >= 20
    UNION ALL
    SELECT station_id, element, month, day_count, remaining, rounds + 1
    FROM (
        SELECT *, list_filter(kept, lambda v: (n * v - s) * (n * v - s) <= 9 * (n * q - s * s))
                      AS remaining
        FROM (SELECT *, len(kept) AS n, list_sum(kept) AS s,
                     list_sum(list_transform(kept, lambda v: v * v)) AS q
              FROM clipping)
    )
    WHERE len(remaining) < n
)
SELECT station_id, element, month, day_count, len(kept)::INT AS kept_count,
       list_avg(kept) / 10 AS normal_c, list_stddev_pop(kept) / 10 AS stddev_c, rounds
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY station_id, element, month)
