-- Terms that the definitions of the jobs share.
WITH
measure_list AS (
    SELECT ['pm10', 'pm25', 'cl_ion', 'no3', 'so4', 'ca_ion', 'na_ion', 'k_ion', 'nh4', 'mg_ion', 'oc', 'ec',
            'hg', 'br', 'arsenic', 'si', 'se', 'te', 'v', 'ca', 'ti', 'ba', 'sc', 'pd', 'co', 'mo', 'k', 'fe',
            'pb', 'tl', 'cu', 'cr', 'cs', 'ag', 'zn', 'sb', 'sn', 'mn', 'cd', 'ni', 'ga'] AS names
),
measures AS (
    SELECT DISTINCT measure, family, file_label, list_position(names, measure) AS position,
           if(family = 'metal', 1000, 1) AS per_microgram
    FROM species_catalog, measure_list
),

-- The hourly series, wide and with one row per cell.
series_lines AS (
    SELECT DISTINCT *, try_strptime(time_text, '%Y-%m-%d:%H') AS obs_time
    FROM station_series
    WHERE regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}:([01][0-9]|2[0-3])') AND obs_time IS NOT NULL
),
series AS (
    SELECT stationcode, obs_time,
           if(isfinite(longitude), nullif(longitude, -999), NULL) AS longitude,
           if(isfinite(latitude), nullif(latitude, -999), NULL) AS latitude,
           list_filter([COLUMNS(* EXCLUDE (time_text, stationcode, obs_time, longitude, latitude))],
                       lambda x: isfinite(x) AND x > 0)[1] AS '\0'
    FROM series_lines
),
cells AS (
    SELECT stationcode, obs_time, measure, family, position, value, value / per_microgram AS micrograms
    FROM series UNPIVOT INCLUDE NULLS (
        value FOR measure IN (COLUMNS(* EXCLUDE (stationcode, obs_time, longitude, latitude)))
    ) JOIN measures USING (measure)
),
linked_cells AS (
    SELECT *, lag(value) OVER in_time AS prev_value, lead(value) OVER in_time AS next_value
    FROM cells
    WINDOW in_time AS (PARTITION BY stationcode, measure ORDER BY obs_time)
),
metal_cells AS (
    SELECT *, micrograms < if(measure IN ('ca', 'si'), 0.1, 0) AS too_low,
           micrograms > CASE WHEN measure IN ('ca', 'si') THEN 10 WHEN measure = 'fe' THEN 2 ELSE 1 END AS too_high
    FROM cells
    WHERE family = 'metal'
),
metal_totals AS (
    SELECT stationcode, obs_time, count(value)::INT AS n_metals,
           list_reduce(list(coalesce(micrograms, 0) ORDER BY position), lambda a, b: a + b) AS total,
           count(*) FILTER (too_low OR too_high)::INT AS n_beyond
    FROM metal_cells
    GROUP BY ALL
),

-- The series with its derived quantities.
hours AS (
    SELECT *,
           coalesce(cl_ion, 0) + coalesce(no3, 0) + coalesce(so4, 0) + coalesce(ca_ion, 0)
               + coalesce(na_ion, 0) + coalesce(k_ion, 0) + coalesce(nh4, 0) + coalesce(mg_ion, 0) AS ionic,
           coalesce(so4, 0) + coalesce(no3, 0) + coalesce(nh4, 0) AS sna,
           list_count([cl_ion, no3, so4, ca_ion, na_ion, k_ion, nh4, mg_ion])::INT AS n_ions,
           n_ions = 8 AND pm10 + pm25 IS NOT NULL AS ions_complete,
           so4 * 2 / 96 + no3 / 62 AS acid_eq,
           nh4 / 18 AS nh4_eq,
           acid_eq / nh4_eq AS balance,
           balance BETWEEN 0.7 AND 1.3 AS balance_ok,
           so4 / 48 + no3 / 62 + cl_ion / 35.5 AS ae,
           na_ion / 23 + nh4 / 18 + k_ion / 39 + mg_ion / 12 + ca_ion / 20 AS ce,
           pm25 <= 15 AS clean,
           pm25 / pm10 < 0.3 AS dusty
    FROM series
),
carbon_hours AS (
    SELECT stationcode, obs_time, pm10, pm25, oc, ec,
           oc / pm25 AS oc_pm25, ec / pm25 AS ec_pm25, (oc + ec) / pm25 AS ocec_pm25, oc / ec AS oc_ec,
           if(oc_pm25 <= 0.3 AND ec_pm25 <= 0.2 AND ocec_pm25 <= 0.5 AND oc_ec BETWEEN 0.6 AND 10, 0, 1) AS label,
           row_number() OVER (PARTITION BY stationcode ORDER BY oc DESC, obs_time) AS oc_place
    FROM series
    WHERE pm10 + pm25 + oc + ec IS NOT NULL
),
carbon_features AS (
    FROM carbon_hours UNPIVOT (value FOR name IN (pm10, pm25, oc, ec, oc_pm25, ec_pm25, ocec_pm25, oc_ec))
),

-- The naive Bayes model of the fullest station, applied to every carbon hour.
fullest AS (SELECT stationcode FROM carbon_hours GROUP BY ALL ORDER BY count(*) DESC, stationcode LIMIT 1),
bayes_model AS (
    SELECT label AS class, name,
           ln(count(*) / sum(count(*)) OVER (PARTITION BY name)) AS prior,
           ln((sum(value) + 1) / (sum(sum(value)) OVER (PARTITION BY label) + 8)) AS weight
    FROM carbon_features SEMI JOIN fullest USING (stationcode)
    WHERE oc_place > 6
    GROUP BY label, name
),
bayes_predictions AS (
    SELECT stationcode, obs_time, label,
           max(prior) FILTER (class = 0) + sum(value * weight) FILTER (class = 0) AS score_0,
           max(prior) FILTER (class = 1) + sum(value * weight) FILTER (class = 1) AS score_1,
           if(score_0 IS NULL OR score_1 > score_0, 1, 0) AS prediction
    FROM carbon_features JOIN bayes_model USING (name)
    GROUP BY stationcode, obs_time, label
),

-- Readings.
stations AS (
    SELECT stationcode, round_even(min(longitude) * 1e3, 0) / 1e3 AS longitude,
           round_even(min(latitude) * 1e3, 0) / 1e3 AS latitude
    FROM station_list
    GROUP BY ALL
),
accepted AS (
    SELECT s.stationcode, lst AS obs_time, parameterid, family, measure, method_name, method_rank, value, received_at
    FROM readings r JOIN species_catalog USING (parameterid) JOIN stations s ON r.stationcode = s.stationcode::VARCHAR
    WHERE lst = date_trunc('hour', lst) AND qccode = 0 AND isfinite(value) AND value >= 0
),
reading_hours AS (
    SELECT unnest(range(first_hour, first_hour + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS obs_time
    FROM (SELECT DISTINCT date_trunc('month', lst)::TIMESTAMP AS first_hour FROM readings)
),
accepted_balances AS (
    SELECT stationcode, obs_time, max(value) FILTER (measure = 'so4') AS so4,
           max(value) FILTER (measure = 'no3') AS no3,
           max(value) FILTER (measure = 'nh4') AS nh4, (so4 * 2 / 96 + no3 / 62) / (nh4 / 18) AS balance,
           balance BETWEEN 0.7 AND 1.3 AS balance_ok
    FROM accepted
    WHERE value > 0
    GROUP BY stationcode, obs_time
),
network_values AS (
    SELECT stationcode, obs_time, measure, nullif(max(value), 0) AS value
    FROM (FROM accepted QUALIFY method_rank = min(method_rank) OVER (PARTITION BY obs_time, measure))
    GROUP BY ALL
),
station_values AS (
    SELECT stationcode, obs_time, measure, method_name, value
    FROM accepted
    WHERE value > 0
    QUALIFY row_number() OVER (PARTITION BY stationcode, obs_time, measure ORDER BY method_rank, value DESC) = 1
),

-- Hour files.
split_files AS (
    SELECT file_path, regexp_split_to_array(coalesce(content, ''), '\r?\n') AS lines,
           if(lines[1] = '', [], string_split(lines[1], ',')) AS header,
           regexp_extract(file_path, '(^|/)obs_com_([0-9]{8}([01][0-9]|2[0-3]))\.txt$', 2) AS hour_key
    FROM hour_files
),
file_lines AS (
    SELECT file_path, header, try_strptime(hour_key, '%Y%m%d%H') AS obs_time, string_split(line, ',') AS fields,
           try_cast(regexp_extract(fields[list_position(header, 'stationcode')], '^[0-9]{1,18}$') AS BIGINT)
               AS stationcode
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number FROM split_files)
    WHERE line_number > 1 AND obs_time IS NOT NULL AND stationcode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stationcode, obs_time ORDER BY file_path, line_number) = 1
),
file_values AS (
    SELECT stationcode, obs_time, measure, if(isfinite(number), nullif(number, -999), NULL) AS value
    FROM (
        SELECT *, try_cast(regexp_extract(fields[list_position(header, file_label)],
                                          '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE) AS number
        FROM file_lines,
             (SELECT measure, file_label FROM measures UNION ALL VALUES ('longitude', 'longitude'),
                 ('latitude', 'latitude'))
    )
),

-- The long tables above, with one column per measure.
widened AS (
    PIVOT (
        SELECT 'network' AS source, * FROM network_values
        UNION ALL SELECT 'station', * EXCLUDE (method_name) FROM station_values
        UNION ALL SELECT 'files', * FROM file_values
        UNION ALL SELECT 'delivery', * REPLACE (if(value > 0 OR measure LIKE 'l%tude', value, NULL) AS value)
            FROM file_values
    )
    ON measure IN (
        'longitude', 'latitude', 'pm10', 'pm25', 'cl_ion', 'no3', 'so4', 'ca_ion', 'na_ion', 'k_ion', 'nh4', 'mg_ion',
        'oc', 'ec', 'hg', 'br', 'arsenic', 'si', 'se', 'te', 'v', 'ca', 'ti', 'ba', 'sc', 'pd', 'co', 'mo', 'k', 'fe',
        'pb', 'tl', 'cu', 'cr', 'cs', 'ag', 'zn', 'sb', 'sn', 'mn', 'cd', 'ni', 'ga'
    )
    USING max(value)
    GROUP BY source, stationcode, obs_time
)
