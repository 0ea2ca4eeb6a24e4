WITH viewed AS (FROM cells WHERE family IN ('pm', 'ion'))
SELECT stationcode, a.measure AS missing_measure, b.measure AS present_measure,
       count(*) FILTER (a.value IS NULL) AS n_missing, count(b.value) FILTER (a.value IS NULL) AS n_fillable,
       n_fillable / nullif(n_missing, 0) AS fillable_share
FROM viewed a JOIN viewed b USING (stationcode, obs_time)
WHERE a.measure <> b.measure
GROUP BY stationcode, a.measure, b.measure
