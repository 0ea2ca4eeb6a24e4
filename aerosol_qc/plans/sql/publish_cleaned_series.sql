WITH judged AS (
    SELECT stationcode, obs_time, pm25 - lag(pm25) OVER (PARTITION BY stationcode ORDER BY obs_time) > 30 AS rose,
           NOT balance_ok AS unbalanced, oc / pm25 > 0.3 OR (oc + ec) / pm25 > 0.5 AS sooty, total > pm25 AS heavy
    FROM hours JOIN metal_totals USING (stationcode, obs_time)
),
masked AS (
    SELECT stationcode, obs_time, measure, value AS measured,
           if(measure = 'pm25' AND rose OR measure IN ('so4', 'no3', 'nh4') AND unbalanced
              OR measure = 'oc' AND sooty OR family = 'metal' AND heavy, NULL, value) AS kept
    FROM cells JOIN judged USING (stationcode, obs_time)
)
PIVOT (
    SELECT *, (count(measured) OVER same_hour - count(kept) OVER same_hour)::INT AS n_blanked
    FROM masked
    WINDOW same_hour AS (PARTITION BY stationcode, obs_time)
)
ON measure IN (
    'pm10', 'pm25', 'cl_ion', 'no3', 'so4', 'ca_ion', 'na_ion', 'k_ion', 'nh4', 'mg_ion', 'oc', 'ec',
    'hg', 'br', 'arsenic', 'si', 'se', 'te', 'v', 'ca', 'ti', 'ba', 'sc', 'pd', 'co', 'mo', 'k', 'fe',
    'pb', 'tl', 'cu', 'cr', 'cs', 'ag', 'zn', 'sb', 'sn', 'mn', 'cd', 'ni', 'ga'
)
USING max(kept)
GROUP BY stationcode, obs_time, n_blanked
