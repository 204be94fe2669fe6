WITH annual AS (
    SELECT year, element,
           sign(sum(value)) * ((abs(sum(value)) * 20 + count(*)) // (2 * count(*))) / 100 AS figure
    FROM silver WHERE element IN ('TMAX', 'TMIN') GROUP BY year, element
)
SELECT element, count(*)::INT AS year_count, min(year) AS first_year, max(year) AS last_year,
       CASE WHEN count(*) > 1 THEN 10 * regr_slope(figure, year) END AS slope_c_per_decade,
       CASE WHEN min(figure) < max(figure) THEN pow(corr(figure, year), 2) END AS r_squared,
       first(year ORDER BY figure DESC, year) AS warmest_year,
       first(year ORDER BY figure, year) AS coldest_year
FROM annual GROUP BY element
