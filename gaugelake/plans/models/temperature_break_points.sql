-- Each step finds the best split of the segments on both sides of the previous step's splits.
WITH RECURSIVE anomalies AS (
    SELECT station_id, make_date(year, month, 1) AS start,
           mean_c - avg(mean_c) OVER (PARTITION BY station_id, month) AS anomaly_c
    FROM monthly WHERE element = 'TMAX'
),
splits AS (
    SELECT station_id, NULL::DATE AS break_month, NULL::DOUBLE AS shift_c, NULL::DOUBLE AS score,
           0 AS depth, [list({'start': start, 'c': anomaly_c} ORDER BY start)] AS sides
    FROM anomalies GROUP BY station_id
    UNION ALL
    SELECT station_id, segment[m + 1].start, shift, strength, depth + 1,
           [segment[:m], segment[m + 1:]]
    FROM (
        SELECT *, list_avg(c[m + 1:]) - list_avg(c[:m]) AS shift,
               abs(shift) * sqrt(m * (len(c) - m) / len(c)) AS strength
        FROM (
            SELECT *, list_transform(segment, lambda entry: entry.c) AS c,
                   unnest(range(12, len(segment) - 11)) AS m
            FROM (SELECT station_id, depth, unnest(sides) AS segment FROM splits)
        )
    )
    WHERE round(strength, 9) > 4
    QUALIFY row_number() OVER (PARTITION BY station_id, segment[1].start
                               ORDER BY round(strength, 9) DESC, m) = 1
)
SELECT station_id, break_month, shift_c, score, depth FROM splits WHERE depth > 0
