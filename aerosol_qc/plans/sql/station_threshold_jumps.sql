SELECT stationcode, obs_time, measure, value, abs(value - prev_value) / value AS rel_change,
       quantile_cont(rel_change, 0.9) OVER (PARTITION BY stationcode, measure) AS threshold
FROM linked_cells JOIN hours USING (stationcode, obs_time)
WHERE measure IN ('so4', 'no3', 'nh4') AND (clean AND dusty) IS NOT TRUE
QUALIFY rel_change > threshold * (1 + 1e-9)
