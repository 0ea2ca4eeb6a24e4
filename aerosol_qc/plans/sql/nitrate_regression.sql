WITH scoped AS (SELECT unnest([stationcode, NULL]) AS scope, no3, nh4, so4 FROM hours WHERE ions_complete),
planes AS (
    SELECT scope, count(*) AS n,
           if(n >= 4 AND min(nh4) < max(nh4) AND min(so4) < max(so4) AND corr(nh4, so4) ** 2 <= 1 - 1e-9,
              var_pop(nh4) * var_pop(so4) - covar_pop(nh4, so4) ** 2, NULL) AS determinant,
           (covar_pop(no3, nh4) * var_pop(so4) - covar_pop(no3, so4) * covar_pop(nh4, so4)) / determinant AS b_nh4,
           (covar_pop(no3, so4) * var_pop(nh4) - covar_pop(no3, nh4) * covar_pop(nh4, so4)) / determinant AS b_so4,
           avg(no3) - b_nh4 * avg(nh4) - b_so4 * avg(so4) AS intercept
    FROM scoped
    GROUP BY scope
)
SELECT p.scope AS stationcode, n, intercept, b_nh4, b_so4,
       sqrt(avg((no3 - intercept - b_nh4 * nh4 - b_so4 * so4) ** 2)) AS rmse
FROM planes p JOIN scoped s ON p.scope IS NOT DISTINCT FROM s.scope
GROUP BY ALL
