WITH binned AS (
    SELECT stationcode, obs_time, name, min(value) OVER same AS lo, nullif(max(value) OVER same - lo, 0) AS span,
           least(floor(10 * (value - lo) / span), 9) AS bin, count(*) OVER same AS n
    FROM carbon_features
    WHERE oc_place > 6 AND name IN ('oc', 'ec')
    WINDOW same AS (PARTITION BY stationcode, name)
),
scores AS (
    SELECT stationcode, obs_time, coalesce(sum(-log2(density + 0.1)), 0) AS score
    FROM (SELECT *, count(*) OVER (PARTITION BY stationcode, name, bin) / n / (span / 10) AS density FROM binned)
    GROUP BY ALL
)
SELECT stationcode, obs_time, score, if(score - threshold > 1e-9 * abs(threshold), 1, 0) AS label
FROM (SELECT *, quantile_cont(score, 0.95) OVER (PARTITION BY stationcode) AS threshold FROM scores)
