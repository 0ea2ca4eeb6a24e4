SELECT stationcode, obs_time, n_ions, ionic, sna,
       coalesce(list_sum([cl_ion, ca_ion, na_ion, k_ion, mg_ion]), 0) AS other_ions, acid_eq, nh4_eq, balance,
       balance_ok,
       if(NOT balance_ok, NULL, sna) AS sna_checked, ions_complete AS complete
FROM hours
