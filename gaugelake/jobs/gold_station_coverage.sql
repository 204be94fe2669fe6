SELECT year, count(DISTINCT station_id) AS active_stations, count(*) AS total_records,
       list_sort(list(DISTINCT element)) AS elements_covered,
       count(DISTINCT country_code) AS countries_covered
FROM silver GROUP BY year
