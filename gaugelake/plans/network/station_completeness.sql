WITH months AS (
    SELECT station_id, year, element, month, count(*) AS days,
           min(obs_date) AS first_date, max(obs_date) AS last_date
    FROM daily GROUP BY ALL
)
SELECT station_id, year, element, sum(days)::INT AS days_reported,
       sum(days) / dayofyear(make_date(year, 12, 31)) AS completeness,
       min(first_date) AS first_date, max(last_date) AS last_date,
       (count(*) FILTER (day(last_day(make_date(year, month, 1))) - days <= 5))::INT
           AS complete_months
FROM months GROUP BY station_id, year, element
