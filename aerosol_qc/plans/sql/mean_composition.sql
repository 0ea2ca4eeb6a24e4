SELECT stationcode, measure, family, count(*) AS n, avg(micrograms) AS mean,
       avg(micrograms) / sum(avg(micrograms)) OVER (PARTITION BY stationcode, family) AS share
FROM cells
WHERE family IN ('ion', 'metal') AND value IS NOT NULL
GROUP BY stationcode, measure, family
