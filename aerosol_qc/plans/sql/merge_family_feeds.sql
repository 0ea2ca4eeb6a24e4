WITH delivered AS (
    SELECT stationcode, obs_time, bool_or(family = 'pm') AS has_pm, bool_or(family = 'ion') AS has_ion,
           bool_or(family = 'carbon') AS has_carbon, bool_or(family = 'metal') AS has_metal
    FROM accepted
    GROUP BY ALL
)
SELECT delivered.*, w.* EXCLUDE (source, stationcode, obs_time, longitude, latitude)
FROM delivered LEFT JOIN (FROM widened WHERE source = 'network') w USING (stationcode, obs_time)
