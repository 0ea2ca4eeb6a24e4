SELECT stationcode, obs_time, pm25, n_metals, total, pm25 < total AS abnormal, n_beyond,
       if(pm25 < total, NULL, COLUMNS(series.* EXCLUDE (
           stationcode, obs_time, longitude, latitude, pm10, pm25, cl_ion, no3, so4, ca_ion, na_ion, k_ion, nh4,
           mg_ion, oc, ec
       )) / 1000) AS '\0'
FROM series JOIN metal_totals USING (stationcode, obs_time)
