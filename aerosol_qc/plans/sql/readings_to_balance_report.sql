SELECT stationcode, strftime(obs_time, '%Y%m') AS month_key, count(*) AS n_hours,
       count(*) FILTER (balance_ok) AS n_pass,
       count(*) FILTER (NOT balance_ok) AS n_fail, count(*) FILTER (balance IS NULL) AS n_unknown
FROM stations CROSS JOIN reading_hours LEFT JOIN accepted_balances USING (stationcode, obs_time)
GROUP BY ALL
