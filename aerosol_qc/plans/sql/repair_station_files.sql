WITH counted AS (
    SELECT stationcode, count(*) FILTER (obs_time IS NULL) AS n_bad_time,
           count(obs_time) FILTER (ga IS NULL) AS n_short, count(obs_time) FILTER (ga IS NOT NULL) AS n_sound
    FROM station_series
    LEFT JOIN (SELECT DISTINCT time_text, obs_time FROM series_lines) USING (time_text)
    GROUP BY ALL
),
written AS (
    SELECT stationcode, stationcode || '.txt' AS file_name, count(DISTINCT obs_time) AS n_lines,
           min(obs_time) AS first_hour, max(obs_time) AS last_hour, count(value) AS n_cells
    FROM cells SEMI JOIN (FROM series_lines WHERE ga IS NOT NULL) USING (stationcode, obs_time)
    GROUP BY ALL
)
SELECT stationcode, file_name, n_bad_time, n_short, n_sound - coalesce(n_lines, 0) AS n_repeat,
       coalesce(n_lines, 0) AS n_kept, first_hour, last_hour, coalesce(n_cells, 0) AS n_values
FROM counted LEFT JOIN written USING (stationcode)
