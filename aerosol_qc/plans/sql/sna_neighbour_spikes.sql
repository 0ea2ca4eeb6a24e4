SELECT stationcode, obs_time, measure, value, prev_value, next_value
FROM linked_cells
WHERE measure IN ('so4', 'no3', 'nh4') AND abs(value - prev_value) / value > 0.4
    AND abs(value - next_value) / value > 0.4
