WITH months AS (
    SELECT stationcode, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM (SELECT stationcode, date_trunc('month', obs_time)::TIMESTAMP AS month FROM series)
    GROUP BY stationcode
),
recorded AS (SELECT stationcode, obs_time, date_trunc('month', obs_time) AS month, count(value) AS n
    FROM cells GROUP BY ALL)
SELECT stationcode, strftime(month, '%Y%m') AS month_key, day(last_day(month)) * 24 AS n_hours,
       count(*) FILTER (n > 0) AS n_measured, count(*) FILTER (n = 0) AS n_blank, n_hours - count(n) AS n_absent,
       n_measured / n_hours AS capture
FROM months LEFT JOIN recorded USING (stationcode, month)
GROUP BY stationcode, month
