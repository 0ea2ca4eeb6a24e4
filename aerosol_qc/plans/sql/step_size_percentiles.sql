WITH steps AS (
    SELECT stationcode, measure, unnest(['absolute', 'relative']) AS kind,
           unnest([abs(value - prev_value), abs(value - prev_value) / value]) AS step
    FROM linked_cells
    WHERE measure IN ('pm10', 'pm25', 'so4', 'no3', 'nh4') AND value + prev_value IS NOT NULL
)
SELECT stationcode, measure, kind, n, mean, q[1] AS p05, q[2] AS p10, q[3] AS p20, q[4] AS p30, q[5] AS p40,
       q[6] AS p50, q[7] AS p80, q[8] AS p90, q[9] AS p95, q[10] AS p97, q[11] AS p99, maximum
FROM (
    SELECT stationcode, measure, kind, count(*) AS n, avg(step) AS mean, max(step) AS maximum,
           quantile_cont(step, [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.8, 0.9, 0.95, 0.97, 0.99]) AS q
    FROM steps
    GROUP BY ALL
)
