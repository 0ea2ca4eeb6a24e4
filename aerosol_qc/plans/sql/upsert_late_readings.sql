SELECT stationcode, obs_time, w.* EXCLUDE (source, stationcode, obs_time, longitude, latitude), last_received
FROM (SELECT stationcode, obs_time, max(received_at) AS last_received FROM accepted GROUP BY ALL)
LEFT JOIN (FROM widened WHERE source = 'station') w USING (stationcode, obs_time)
