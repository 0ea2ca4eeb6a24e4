SELECT strftime(lst, '%Y%m') AS month_key, count(*) AS n_rows, count(value) AS n_values,
       count(DISTINCT stationcode) AS n_stations, min(lst) AS first_lst, max(lst) AS last_lst
FROM readings
GROUP BY ALL
