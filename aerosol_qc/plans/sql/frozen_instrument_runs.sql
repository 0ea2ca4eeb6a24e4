WITH runs AS (
    SELECT *, obs_time - to_hours(row_number() OVER (PARTITION BY stationcode, measure, value ORDER BY obs_time)) AS run
    FROM cells
    WHERE value IS NOT NULL
)
SELECT stationcode, measure, value, min(obs_time) AS first_hour, max(obs_time) AS last_hour, count(*) AS n_hours
FROM runs
GROUP BY stationcode, measure, value, run
HAVING n_hours >= 6
