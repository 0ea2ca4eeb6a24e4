WITH pairs AS (
    SELECT stationcode, 'ion' AS model, acid_eq AS x, nh4_eq AS y FROM hours
    UNION ALL SELECT stationcode, 'crust', ca / 1000, si / 1000 FROM hours
    UNION ALL SELECT stationcode, 'carbon', ec, oc FROM carbon_hours WHERE label = 0
)
SELECT * EXCLUDE (fits)
FROM (
    SELECT stationcode, model, count(*) AS n, n >= 3 AND min(x) < max(x) AND min(y) < max(y) AS fits,
           if(fits, regr_intercept(y, x), NULL) AS intercept, if(fits, regr_slope(y, x), NULL) AS slope,
           if(fits, corr(y, x) ** 2, NULL) AS r2, regr_syy(y, x) * (1 - r2) AS rss
    FROM pairs
    WHERE x + y IS NOT NULL
    GROUP BY stationcode, model
)
