WITH highs AS (SELECT * FROM daily WHERE element = 'TMAX'),
neighbours AS (
    SELECT d.station_id, d.neighbour_id, active.year
    FROM station_distances d
    JOIN (SELECT DISTINCT station_id, year FROM highs) active ON active.station_id = d.neighbour_id
    WHERE distance_m <= 100000
    QUALIFY row_number() OVER (PARTITION BY d.station_id, year
                               ORDER BY distance_m, neighbour_id) <= 5
)
SELECT own.station_id, own.obs_date, own.value / 10 AS tmax_c,
       median(other.value) / 10 AS neighbour_median_c, count(*)::INT AS neighbour_count
FROM highs own
JOIN neighbours n ON n.station_id = own.station_id AND n.year = own.year
JOIN highs other ON other.station_id = n.neighbour_id AND other.obs_date = own.obs_date
GROUP BY own.station_id, own.obs_date, own.value
HAVING count(*) >= 2 AND abs(own.value - median(other.value)) > 80
