SELECT lst, stationcode, parameterid, value, p.name AS parameter_name, site_name
FROM readings JOIN species_catalog USING (parameterid) LEFT JOIN parameter_names p USING (parameterid)
LEFT JOIN (SELECT stationcode, min(name) AS site_name FROM site_register WHERE stationcode <> '' GROUP BY ALL)
    USING (stationcode)
WHERE qccode = 0 AND family = 'ion'
