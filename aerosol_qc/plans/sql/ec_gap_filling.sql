WITH lines AS (
    SELECT stationcode, count(*) AS n, regr_intercept(ocec_pm25, oc_pm25) AS a,
           if(n >= 3 AND min(oc_pm25) < max(oc_pm25), regr_slope(ocec_pm25, oc_pm25), NULL) AS b
    FROM carbon_hours
    WHERE label = 0
    GROUP BY stationcode
)
SELECT stationcode, obs_time, coalesce(n, 0) AS n_fit,
       if((a + b * oc / pm25) * pm25 > oc, (a + b * oc / pm25) * pm25 - oc, NULL) AS ec_estimate
FROM series LEFT JOIN lines USING (stationcode)
WHERE ec IS NULL AND oc + pm25 IS NOT NULL
