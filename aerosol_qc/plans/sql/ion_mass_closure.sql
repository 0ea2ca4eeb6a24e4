WITH fitted AS (
    SELECT stationcode, obs_time, ionic,
           if(count(*) OVER same >= 3 AND min(pm25) OVER same < max(pm25) OVER same,
              regr_intercept(ionic, pm25) OVER same + regr_slope(ionic, pm25) OVER same * pm25, NULL) AS expected
    FROM hours
    WHERE n_ions = 8 AND pm25 IS NOT NULL
    WINDOW same AS (PARTITION BY stationcode)
)
SELECT *, stddev_samp(ionic - expected) OVER (PARTITION BY stationcode) AS residual_std,
       abs(ionic - expected) > 3 * residual_std + 1e-9 AS suspect
FROM fitted
