SELECT stationcode, obs_time, viewed AS family, count(*)::INT AS n_missing,
       string_agg(measure, ',' ORDER BY position) AS missing
FROM cells JOIN (VALUES ('ion'), ('carbon'), ('metal')) views(viewed) ON cells.family IN ('pm', viewed)
WHERE value IS NULL
GROUP BY ALL
