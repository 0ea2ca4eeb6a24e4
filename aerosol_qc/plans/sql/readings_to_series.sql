SELECT stationcode, obs_time, strftime(obs_time, '%Y%m') AS month_key, s.longitude, s.latitude,
       w.* EXCLUDE (source, stationcode, obs_time, longitude, latitude)
FROM (SELECT DISTINCT stationcode, obs_time FROM accepted)
JOIN stations s USING (stationcode)
LEFT JOIN (FROM widened WHERE source = 'station') w USING (stationcode, obs_time)
