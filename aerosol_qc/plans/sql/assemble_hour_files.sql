SELECT stationcode, obs_time, s.longitude, s.latitude, w.* EXCLUDE (source, stationcode, obs_time, longitude, latitude)
FROM stations s CROSS JOIN reading_hours
LEFT JOIN (FROM widened WHERE source = 'network') w USING (stationcode, obs_time)
