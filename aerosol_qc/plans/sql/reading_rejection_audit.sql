SELECT strftime(lst, '%Y%m') AS month_key,
       CASE WHEN lst <> date_trunc('hour', lst) THEN 'off_hour'
            WHEN (parameterid IN (SELECT parameterid FROM species_catalog)) IS NOT TRUE THEN 'parameter'
            WHEN (stationcode IN (SELECT stationcode::VARCHAR FROM stations)) IS NOT TRUE THEN 'station'
            WHEN qccode IS DISTINCT FROM 0 THEN 'qccode'
            WHEN isfinite(value) IS NOT TRUE THEN 'no_value'
            WHEN value < 0 THEN 'negative'
            ELSE 'accepted' END AS outcome,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY month_key) AS share
FROM readings
GROUP BY month_key, outcome
