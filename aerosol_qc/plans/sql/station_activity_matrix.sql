PIVOT (SELECT stationcode, strftime(lst, 'm%Y%m') AS month, count(value) AS n FROM readings
    WHERE year(lst) = 2019 GROUP BY ALL)
ON month IN ('m201901', 'm201902', 'm201903', 'm201904', 'm201905', 'm201906',
             'm201907', 'm201908', 'm201909', 'm201910', 'm201911', 'm201912')
USING max(n)
