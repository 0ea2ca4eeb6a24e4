SELECT stationcode, obs_time, strftime(obs_time, '%Y%m') AS month_key, * EXCLUDE (source, stationcode, obs_time)
FROM widened
WHERE source = 'delivery'
