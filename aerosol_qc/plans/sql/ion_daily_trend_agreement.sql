SELECT stationcode, obs_time::DATE AS obs_date, count(*) AS n, avg(pm25) AS mean_pm25, avg(ionic) AS mean_ionic,
       mean_ionic / mean_pm25 AS ion_share, sum(sum(ionic)) OVER same / sum(sum(pm25)) OVER same AS usual_share,
       if(n >= 3 AND max(pm25) - min(pm25) >= 1e-9 AND max(ionic) - min(ionic) >= 1e-9, corr(ionic, pm25), NULL) AS r
FROM hours
WHERE n_ions = 8 AND pm25 IS NOT NULL
GROUP BY stationcode, obs_date
WINDOW same AS (PARTITION BY stationcode)
