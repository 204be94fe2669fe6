WITH days AS (
    SELECT *, CASE WHEN count(*) OVER five = 5 THEN sum(value) OVER five END AS five_day_sum,
           obs_date - (row_number() OVER (PARTITION BY station_id, year, value < 10
                                          ORDER BY obs_date))::INT AS spell
    FROM daily WHERE element = 'PRCP' AND value >= 0
    WINDOW five AS (PARTITION BY station_id, year ORDER BY obs_date
                    RANGE BETWEEN INTERVAL 4 DAYS PRECEDING AND CURRENT ROW)
),
spells AS (
    SELECT *, count(*) OVER (PARTITION BY station_id, year, value < 10, spell) AS spell_days
    FROM days
)
SELECT station_id, year, count(*)::INT AS days_reported,
       (count(*) FILTER (value >= 10))::INT AS wet_days,
       (count(*) FILTER (value >= 100))::INT AS heavy_days,
       coalesce(sum(value) FILTER (value >= 10), 0) / 10 AS wet_total_mm,
       max(value) / 10 AS max_1day_mm, max(five_day_sum) / 10 AS max_5day_mm,
       coalesce(max(spell_days) FILTER (value < 10), 0)::INT AS longest_dry_days
FROM spells GROUP BY station_id, year
