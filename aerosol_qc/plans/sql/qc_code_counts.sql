SELECT strftime(lst, '%Y%m') AS month_key, qccode, name AS qc_name, count(value) AS n_values
FROM readings LEFT JOIN qc_codes USING (qccode)
GROUP BY ALL
