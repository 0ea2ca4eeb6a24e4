WITH variables AS (
    SELECT stationcode, obs_time, measure AS name, value FROM cells WHERE family IN ('pm', 'metal')
    AND value IS NOT NULL
    UNION ALL
    SELECT stationcode, obs_time, 'total', total FROM metal_totals
)
SELECT stationcode, a.name AS x, b.name AS y, count(*) AS n,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS r
FROM variables a JOIN variables b USING (stationcode, obs_time)
WHERE a.name < b.name
GROUP BY ALL
