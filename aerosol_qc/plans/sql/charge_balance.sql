SELECT stationcode, obs_time, ae, ce, ae / ce AS ae_ce, ae_ce < 2 AS below_two FROM hours
