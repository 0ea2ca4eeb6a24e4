SELECT stationcode, obs_time, parameterid, count(*) AS n_readings, count(DISTINCT value) AS n_distinct,
       max(value) AS max_value, min(value) AS min_value, avg(value) AS mean_value, sum(value) AS sum_value
FROM accepted
GROUP BY ALL
HAVING n_readings > 1
