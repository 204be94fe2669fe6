SELECT station_id, obs_date + 1 AS gap_start,
       lead(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) - 1 AS gap_end,
       (gap_end - obs_date)::INT AS missing_days
FROM (SELECT DISTINCT station_id, obs_date FROM daily)
QUALIFY missing_days >= 7
