SELECT stationcode, obs_time, pm10, pm25, cl_ion, no3, so4, ca_ion, na_ion, k_ion, nh4, mg_ion
FROM series
WHERE so4 IS NULL AND nh4 IS NOT NULL
