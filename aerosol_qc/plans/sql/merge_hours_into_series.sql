WITH delivered AS (SELECT * EXCLUDE (source) FROM widened WHERE source = 'delivery')
SELECT stationcode, obs_time, 'kept' AS origin, * EXCLUDE (stationcode, obs_time)
FROM series ANTI JOIN delivered USING (stationcode, obs_time)
UNION ALL BY NAME
SELECT d.*, if(s.stationcode IS NULL, 'added', 'replaced') AS origin
FROM delivered d LEFT JOIN series s ON d.stationcode = s.stationcode AND d.obs_time = s.obs_time
