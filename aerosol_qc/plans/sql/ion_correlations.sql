WITH variables AS (
    SELECT stationcode, obs_time, name, value
    FROM hours UNPIVOT (
        value FOR name IN (pm10, pm25, cl_ion, no3, so4, ca_ion, na_ion, k_ion, nh4, mg_ion, ionic, sna, acid_eq,
            nh4_eq)
    )
)
SELECT stationcode, a.name AS x, b.name AS y, count(*) AS n,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS r
FROM variables a JOIN variables b USING (stationcode, obs_time)
WHERE a.name < b.name
GROUP BY ALL
