SELECT stationcode, obs_time, oc_pm25, ec_pm25, ocec_pm25, oc_ec, oc_pm25 <= 0.3 AS oc_ok, ec_pm25 <= 0.2 AS ec_ok,
       ocec_pm25 <= 0.5 AS ocec_ok, oc_ec BETWEEN 0.6 AND 10 AS ratio_ok, label = 0 AS is_strict,
       if(oc_ok AND ocec_ok, oc, NULL) AS oc_checked, oc_place <= 6 AS extreme
FROM carbon_hours
