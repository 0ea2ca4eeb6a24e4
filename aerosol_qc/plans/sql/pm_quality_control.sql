SELECT stationcode, obs_time, pm10 / pm25 AS pm_ratio, pm10 - pm25 AS coarse, pm_ratio > 12.8 AS inconsistent,
       pm10 - lag(pm10) OVER in_time AS pm10_diff, pm25 - lag(pm25) OVER in_time AS pm25_diff,
       abs(pm10_diff) / pm10 AS pm10_change, abs(pm25_diff) / pm25 AS pm25_change,
       if(abs(pm10_diff) < 27, pm10_diff, NULL) AS pm10_step, if(abs(pm25_diff) < 27, pm25_diff, NULL) AS pm25_step,
       if(pm25_diff > 30, NULL, pm25) AS pm25_by_rise, if(pm25_change > 0.3, NULL, pm25) AS pm25_by_change
FROM series
WINDOW in_time AS (PARTITION BY stationcode ORDER BY obs_time)
