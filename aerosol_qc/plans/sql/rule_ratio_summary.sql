WITH ratios AS (
    SELECT stationcode, name, value
    FROM (SELECT stationcode, pm10 / pm25 AS pm_ratio, balance, ae / ce AS ae_ce FROM hours)
    UNPIVOT (value FOR name IN (pm_ratio, balance, ae_ce))
    UNION ALL
    SELECT stationcode, name, value FROM carbon_features WHERE name IN ('oc_pm25', 'ec_pm25', 'ocec_pm25', 'oc_ec')
)
SELECT stationcode, name AS quantity, n, mean, std, minimum, q[1] AS p05, q[2] AS p10, q[3] AS p50, q[4] AS p80,
       q[5] AS p85, q[6] AS p90, q[7] AS p95, q[8] AS p97, q[9] AS p99, maximum
FROM (
    SELECT stationcode, name, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
           max(value) AS maximum, quantile_cont(value, [0.05, 0.1, 0.5, 0.8, 0.85, 0.9, 0.95, 0.97, 0.99]) AS q
    FROM ratios
    GROUP BY ALL
)
