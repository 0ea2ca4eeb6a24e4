WITH viewed_hours AS (
    SELECT stationcode, obs_time, viewed, count(value) = count(*) AS complete
    FROM cells JOIN (VALUES ('ion'), ('carbon'), ('metal')) views(viewed) ON family IN ('pm', viewed)
    GROUP BY ALL
)
SELECT stationcode, viewed AS family, count(*) AS n_rows, count(*) FILTER (complete) AS n_complete,
       row_number() OVER (PARTITION BY viewed ORDER BY n_complete DESC, stationcode) AS place
FROM viewed_hours
GROUP BY stationcode, viewed
