WITH histories AS (
    SELECT country_code, list(DISTINCT year) AS years FROM daily GROUP BY station_id, country_code
),
states AS (
    SELECT country_code, year::INT AS year, list_contains(years, year) AS is_active,
           list_contains(years, year - 1) AS was_active, list_min(years) = year AS is_new
    FROM (SELECT *, unnest(range(2010, 2020)) AS year FROM histories)
)
SELECT country_code, year, count(*) FILTER (is_active) AS active_stations,
       count(*) FILTER (is_new) AS new_stations,
       count(*) FILTER (is_active AND was_active) AS continuing_stations,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returned_stations,
       count(*) FILTER (NOT is_active) AS lost_stations
FROM states WHERE is_active OR was_active GROUP BY country_code, year
