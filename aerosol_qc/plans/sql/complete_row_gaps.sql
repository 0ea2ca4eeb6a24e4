SELECT stationcode, obs_time, lag(obs_time) OVER (PARTITION BY stationcode ORDER BY obs_time) AS prev_time,
       date_diff('hour', prev_time, obs_time) AS gap_hours
FROM hours
WHERE ions_complete
