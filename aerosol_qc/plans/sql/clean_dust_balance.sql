SELECT stationcode,
       CASE WHEN clean AND dusty THEN 'both' WHEN clean THEN 'clean' WHEN dusty THEN 'dust'
            WHEN NOT clean AND NOT dusty THEN 'ordinary' ELSE 'unknown' END AS regime,
       count(*) AS n_hours, count(*) FILTER (balance_ok) AS n_pass, count(*) FILTER (NOT balance_ok) AS n_fail,
       count(*) FILTER (balance IS NULL) AS n_unknown, if(regime IN ('ordinary', 'unknown'), n_fail, 0) AS n_rejected
FROM hours
GROUP BY stationcode, regime
