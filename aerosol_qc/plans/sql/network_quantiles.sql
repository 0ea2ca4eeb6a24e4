SELECT measure, count(*) AS n, quantile_cont(micrograms, 0.05) AS p05, quantile_cont(micrograms, 0.5) AS p50,
       quantile_cont(micrograms, 0.95) AS p95, quantile_cont(micrograms, 0.99) AS p99
FROM cells
WHERE value IS NOT NULL
GROUP BY ALL
