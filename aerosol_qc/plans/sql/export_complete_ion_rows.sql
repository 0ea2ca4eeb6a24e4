SELECT stationcode, obs_time, pm25, cl_ion, no3, so4, ca_ion, na_ion, k_ion, nh4, mg_ion FROM hours WHERE ions_complete
