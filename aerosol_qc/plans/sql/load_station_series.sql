SELECT stationcode, obs_time, strftime(obs_time, '%Y%m') AS month_key, * EXCLUDE (stationcode, obs_time) FROM series
