SELECT stationcode, obs_time, (clean AND dusty) IS TRUE AS set_aside,
       if(set_aside, NULL, abs(so4 - lag(so4) OVER in_time) / so4) AS so4_change,
       if(set_aside, NULL, abs(no3 - lag(no3) OVER in_time) / no3) AS no3_change,
       if(set_aside, NULL, abs(nh4 - lag(nh4) OVER in_time) / nh4) AS nh4_change,
       if(set_aside OR so4_change > 0.4, NULL, so4) AS so4_by_40,
       if(set_aside OR so4_change > 0.31, NULL, so4) AS so4_by_31
FROM hours
WINDOW in_time AS (PARTITION BY stationcode ORDER BY obs_time)
