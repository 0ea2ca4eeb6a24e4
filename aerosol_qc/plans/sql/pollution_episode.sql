WITH marked AS (SELECT *, obs_time > '2019-02-20' AND obs_time < '2019-02-28' AS during FROM carbon_hours)
SELECT stationcode, obs_time, pm25, oc, ec, pm25 / avg(pm25) FILTER (NOT during) OVER same AS pm25_factor,
       oc / avg(oc) FILTER (NOT during) OVER same AS oc_factor, ec / avg(ec) FILTER (NOT during) OVER same AS ec_factor
FROM marked
WINDOW same AS (PARTITION BY stationcode)
QUALIFY during
