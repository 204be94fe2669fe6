-- The tables that the statements of all queries share.
WITH dated AS (
    SELECT * EXCLUDE (day) REPLACE (day AS obs_date),
           left(station_id, 2) AS country_code, year(day)::INT AS year, month(day)::INT AS month
    FROM (
        SELECT *, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date >= '0001'
                       THEN try_strptime(obs_date, '%Y%m%d')::DATE END AS day
        FROM bronze_observations
    )
),
silver AS (
    SELECT * FROM dated
    WHERE year BETWEEN 2010 AND 2019 AND value IS NOT NULL AND coalesce(q_flag, '') = ''
      AND element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW')
),
daily AS (
    SELECT station_id, country_code, element, obs_date, year, month, max(value)::BIGINT AS value
    FROM silver WHERE station_id IS NOT NULL GROUP BY ALL
),
plausible AS (
    SELECT * FROM daily
    WHERE CASE element WHEN 'PRCP' THEN value BETWEEN 0 AND 20000
                       WHEN 'SNOW' THEN value BETWEEN 0 AND 2500
                       ELSE value BETWEEN -900 AND 600 END
),
monthly AS (
    SELECT station_id, element, year, month,
           sum(value) AS value_sum, count(*) AS day_count, sum(value) / (10 * count(*)) AS mean_c
    FROM daily WHERE element IN ('TMAX', 'TMIN') GROUP BY ALL HAVING count(*) >= 20
),
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '((?:"[^"]*")*[^,]*),', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"')
                                  ELSE field END, '')
    ) AS fields
    FROM landing_lines WHERE NOT regexp_full_match(line_text, ' *')
),
landed AS (
    SELECT file_id, line_no, folder, delivery, arrived_at, line_text, fields,
           DATE '1970-01-01' + floor(epoch(arrived_at) / 86400)::INT AS arrival_date,
           fields[1] AS station_id,
           CASE WHEN regexp_full_match(fields[2], '[0-9]{8}') AND fields[2] >= '0001'
                THEN try_strptime(fields[2], '%Y%m%d')::DATE END AS obs_date,
           fields[3] AS element,
           CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+')
                THEN TRY_CAST(fields[4] AS INT) END AS value,
           fields[5] AS m_flag, fields[6] AS q_flag, fields[7] AS s_flag, fields[8] AS obs_time,
           left(station_id, 2) AS country_code,
           year(obs_date)::INT AS year, month(obs_date)::INT AS month,
           coalesce(element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW'), false) AS is_tracked,
           obs_date IS NOT NULL AND value IS NOT NULL AND q_flag IS NULL AND is_tracked AS is_clean,
           coalesce(folder = printf('landing/%04d/%02d/', year, month), false) AS in_own_folder
    FROM split_lines
),
placed AS (
    SELECT station_id, latitude, longitude FROM stations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND isfinite(latitude + longitude)
),
station_distances AS (
    SELECT a.station_id, b.station_id AS neighbour_id,
           round(2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
           ))))::INT AS distance_m
    FROM placed a JOIN placed b ON a.station_id <> b.station_id
)
