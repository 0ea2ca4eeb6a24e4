WITH verdicts AS (
    SELECT stationcode, pm10 / pm25 <= 12.8 AS pm_ratio, balance_ok AS ion_balance,
           if(dusty IS NULL, NULL, NOT clean AND NOT dusty) AS ordinary_air, oc / pm25 <= 0.3 AS oc_share,
           ec / pm25 <= 0.2 AS ec_share, (oc + ec) / pm25 <= 0.5 AS carbon_share, oc / ec BETWEEN 0.6 AND 10 AS oc_ec,
           ca / 1000 <= 10 AS calcium, pm25 >= total AS metal_total
    FROM hours JOIN metal_totals USING (stationcode, obs_time)
)
SELECT stationcode, rule_name, count(*) FILTER (passed) AS n_pass, count(*) FILTER (NOT passed) AS n_fail,
       count(*) FILTER (passed IS NULL) AS n_unknown, n_pass / count(*) AS kept_share
FROM verdicts UNPIVOT INCLUDE NULLS (passed FOR rule_name IN (COLUMNS(* EXCLUDE (stationcode))))
GROUP BY stationcode, rule_name
