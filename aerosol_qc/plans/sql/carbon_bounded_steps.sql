SELECT stationcode, obs_time, oc - lag(oc) OVER in_time AS oc_diff, ec - lag(ec) OVER in_time AS ec_diff,
       if(abs(oc_diff) < 5, oc_diff, NULL) AS oc_step, if(abs(ec_diff) < 5, ec_diff, NULL) AS ec_step
FROM carbon_hours
WHERE oc_place > 6
WINDOW in_time AS (PARTITION BY stationcode ORDER BY obs_time)
