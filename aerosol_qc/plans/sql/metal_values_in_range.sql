SELECT stationcode, obs_time, 'sn' AS measure, sn / 1000 AS value FROM series WHERE value > 0 AND value < 1
