SELECT stationcode, obs_time, measure, network_method, n.value AS network_value,
       s.method_name AS station_method, s.value AS station_value
FROM (
    SELECT DISTINCT stationcode, obs_time, measure,
           arg_min(method_name, method_rank) OVER (PARTITION BY obs_time, measure) AS network_method
    FROM accepted
    WHERE family = 'carbon'
)
LEFT JOIN network_values n USING (stationcode, obs_time, measure)
LEFT JOIN station_values s USING (stationcode, obs_time, measure)
