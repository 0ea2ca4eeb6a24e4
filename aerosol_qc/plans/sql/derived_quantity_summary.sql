SELECT stationcode, quantity, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.8) AS p80, quantile_cont(value, 0.9) AS p90,
       quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99, max(value) AS maximum
FROM (
    SELECT stationcode, pm10 - pm25 AS coarse, pm25 / pm10 AS fine_share, ionic, sna, ionic - sna AS other_ions,
           acid_eq, nh4_eq, ae, ce
    FROM hours
) UNPIVOT (value FOR quantity IN (COLUMNS(* EXCLUDE (stationcode))))
GROUP BY ALL
