WITH related(first, second) AS (
    VALUES ('pm25', 'nh4'), ('pm25', 'so4'), ('pm25', 'no3'), ('cl_ion', 'k_ion'), ('so4', 'no3'), ('nh4', 'so4'),
           ('mg_ion', 'k_ion')
),
paired AS (
    SELECT stationcode, obs_time, ions_complete, a.measure, b.measure AS partner, a.value AS y, b.value AS x
    FROM hours JOIN cells a USING (stationcode, obs_time) JOIN cells b USING (stationcode, obs_time)
    WHERE a.family <> 'metal' AND b.family <> 'metal'
      AND (a.measure, b.measure) IN (FROM related UNION ALL SELECT second, first FROM related)
),
lines AS (
    SELECT stationcode, measure, partner, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
           corr(y, x) ** 2 AS r2
    FROM paired
    WHERE ions_complete
    GROUP BY ALL
    HAVING count(*) >= 10 AND min(x) < max(x) AND min(y) < max(y)
)
SELECT stationcode, obs_time, measure, partner, r2, round_even((intercept + slope * x) * 1e3, 0) / 1e3 AS estimate
FROM paired JOIN lines USING (stationcode, measure, partner)
WHERE y IS NULL AND x IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stationcode, obs_time, measure ORDER BY round(r2, 9) DESC, partner) = 1
