SELECT stationcode, obs_time, measure, if(value > prev_value, 'high', 'low') AS direction, value, prev_value, next_value
FROM linked_cells
WHERE family = 'metal' AND (value > prev_value) = (value > next_value)
  AND abs(value - prev_value) / value > 0.4 AND abs(value - next_value) / value > 0.4
