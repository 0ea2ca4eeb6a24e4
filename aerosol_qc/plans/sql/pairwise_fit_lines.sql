WITH variables AS (
    SELECT stationcode, obs_time, name, value FROM hours UNPIVOT (value FOR name IN (pm25, so4, no3, nh4, sna, ionic))
)
SELECT * EXCLUDE (fits)
FROM (
    SELECT stationcode, a.name AS x, b.name AS y, count(*) AS n,
           n >= 3 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value) AS fits,
           if(fits, regr_intercept(b.value, a.value), NULL) AS intercept,
           if(fits, regr_slope(b.value, a.value), NULL) AS slope,
           if(fits, corr(b.value, a.value) ** 2, NULL) AS r2
    FROM variables a JOIN variables b USING (stationcode, obs_time)
    WHERE a.name <> b.name
    GROUP BY stationcode, x, y
)
