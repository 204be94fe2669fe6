WITH highest AS (
    SELECT station_id, obs_date, element, max(value)::BIGINT AS value, min(arrival_date) AS seen_on
    FROM landed WHERE delivery = 1 AND is_clean AND station_id IS NOT NULL AND year = 2020
    GROUP BY ALL
)
SELECT station_id, obs_date, high.value / 10 AS tmax_c, low.value / 10 AS tmin_c,
       (high.value + low.value) / 20 AS tmean_c, (high.value - low.value) / 10 AS range_c,
       greatest(high.seen_on, low.seen_on) AS paired_on
FROM highest high JOIN highest low USING (station_id, obs_date)
WHERE high.element = 'TMAX' AND low.element = 'TMIN'
