WITH grid AS (
    SELECT (i // 360 - 89)::INT AS grid_lat, (i % 360 - 180)::INT AS grid_lon
    FROM range(179 * 360) points(i)
),
reach AS (
    SELECT station_id, grid_lat, grid_lon,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(grid_lat - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(grid_lat))
                 * pow(sin(radians(grid_lon - longitude) / 2), 2)
           ))) AS km
    FROM placed JOIN grid ON grid_lat BETWEEN latitude - 1 AND latitude + 1
    WHERE km <= 100
)
SELECT grid_lat, grid_lon, year, month,
       sum(mean_c / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS tmax_c,
       count(*) AS station_count
FROM monthly JOIN reach USING (station_id) WHERE element = 'TMAX'
GROUP BY grid_lat, grid_lon, year, month
