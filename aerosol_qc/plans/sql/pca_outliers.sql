WITH standardised AS (
    SELECT stationcode, obs_time, (acid_eq - avg(acid_eq) OVER same) / stddev_pop(acid_eq) OVER same AS x,
           (nh4 - avg(nh4) OVER same) / stddev_pop(nh4) OVER same AS y, corr(acid_eq, nh4) OVER same AS r,
           count(*) OVER same >= 4 AND min(nh4) OVER same < max(nh4) OVER same
               AND min(acid_eq) OVER same < max(acid_eq) OVER same AND r * r <= 1 - 1e-9 AS fits,
           if(fits, (x * x - 2 * r * x * y + y * y) / (1 - r * r), NULL) AS score
    FROM hours
    WHERE ions_complete
    WINDOW same AS (PARTITION BY stationcode)
)
SELECT stationcode, obs_time, score,
       if(score > quantile_cont(score, 0.9) OVER (PARTITION BY stationcode) * (1 + 1e-9), 1, 0) AS label
FROM standardised
