SELECT stationcode, a.name AS x, b.name AS y, count(*) AS n,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS r
FROM carbon_features a JOIN carbon_features b USING (stationcode, obs_time, label)
WHERE a.name < b.name AND label = 0
GROUP BY ALL
