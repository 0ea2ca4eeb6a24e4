SELECT stationcode, measure, count(*) AS n_rows, count(value) AS n_present, n_rows - n_present AS n_missing,
       n_present / n_rows AS present_share
FROM cells
GROUP BY stationcode, measure
