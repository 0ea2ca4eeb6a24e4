SELECT stationcode, measure, n, mean, std, minimum, q[1] AS p05, q[2] AS p25, q[3] AS p50, q[4] AS p70, q[5] AS p75,
       q[6] AS p80, q[7] AS p85, q[8] AS p90, q[9] AS p95, q[10] AS p99, maximum
FROM (
    SELECT stationcode, measure, count(micrograms) AS n, avg(micrograms) AS mean, stddev_samp(micrograms) AS std,
           min(micrograms) AS minimum, max(micrograms) AS maximum,
           quantile_cont(micrograms, [0.05, 0.25, 0.5, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 0.99]) AS q
    FROM cells
    GROUP BY ALL
)
