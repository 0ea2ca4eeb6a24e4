WITH polluted AS (
    SELECT stationcode, obs_time::DATE AS day FROM series GROUP BY ALL HAVING round(avg(pm25), 6) > 75
),
episode_days AS (
    SELECT stationcode, day, min(day) OVER episode AS first_day, max(day) OVER episode AS last_day
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY stationcode ORDER BY day))::INT AS island FROM polluted)
    WINDOW episode AS (PARTITION BY stationcode, island)
),
means AS (
    SELECT stationcode, first_day, last_day, measure, count(*) AS n, avg(value) AS mean
    FROM (SELECT *, obs_time::DATE AS day FROM cells WHERE value IS NOT NULL)
    LEFT JOIN episode_days USING (stationcode, day)
    GROUP BY ALL
),
factors AS (
    SELECT *, mean / usual_mean AS factor
    FROM (FROM means WHERE first_day IS NOT NULL)
    LEFT JOIN (SELECT stationcode, measure, mean AS usual_mean FROM means WHERE first_day IS NULL)
        USING (stationcode, measure)
)
SELECT *, factor / max(factor) FILTER (measure = 'pm25') OVER (PARTITION BY stationcode, first_day) AS enrichment
FROM factors
