WITH fenced AS (
    SELECT stationcode, measure, value, quantile_cont(value, [0.25, 0.5, 0.75]) OVER (PARTITION BY stationcode,
           measure) AS q,
           value < q[1] - 1.5 * (q[3] - q[1]) - 1e-9 AS low, value > q[3] + 1.5 * (q[3] - q[1]) + 1e-9 AS high
    FROM cells
    WHERE family = 'carbon' AND value IS NOT NULL
)
SELECT stationcode, measure, count(*) AS n, q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(value) FILTER (NOT low) AS whisker_low, max(value) FILTER (NOT high) AS whisker_high,
       count(*) FILTER (low) AS n_low, count(*) FILTER (high) AS n_high
FROM fenced
GROUP BY ALL
