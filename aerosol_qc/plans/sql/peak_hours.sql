SELECT stationcode, obs_time, measure, value, count(*) OVER (PARTITION BY stationcode, measure, value) AS n_tied
FROM cells
WHERE family IN ('pm', 'carbon')
QUALIFY value = max(value) OVER (PARTITION BY stationcode, measure)
