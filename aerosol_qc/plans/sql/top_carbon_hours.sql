SELECT stationcode, if(oc_place <= 6, 'all', 'trimmed') AS list_name,
       if(oc_place <= 6, oc_place, oc_place - 6)::INT AS place,
       obs_time, oc, ec, pm25
FROM carbon_hours
WHERE oc_place <= 12
UNION ALL
SELECT stationcode, 'strict', row_number() OVER (PARTITION BY stationcode ORDER BY oc_place)::INT AS place, obs_time,
       oc, ec, pm25
FROM carbon_hours
WHERE label = 0
QUALIFY place <= 5
