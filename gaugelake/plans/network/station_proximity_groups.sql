-- A group's least station has no link to a lesser one, so only such stations spread their id.
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM station_distances WHERE distance_m <= 15000),
reach AS (
    SELECT station_id, station_id AS origin FROM placed
    WHERE station_id NOT IN (SELECT station_id FROM links WHERE neighbour_id < station_id)
    UNION
    SELECT neighbour_id, origin FROM reach JOIN links USING (station_id)
)
SELECT station_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM links WHERE links.station_id = reach.station_id) AS link_count
FROM reach GROUP BY station_id
