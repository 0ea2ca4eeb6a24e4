SELECT stationcode, label, count(*) AS n_rows FROM carbon_hours WHERE oc_place > 6 GROUP BY ALL
