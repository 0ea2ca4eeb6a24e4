SELECT stationcode, measure, count(*) FILTER (NOT too_low AND NOT too_high) AS n_within,
       count(*) FILTER (too_low) AS n_below, count(*) FILTER (too_high) AS n_above,
       count(*) FILTER (too_low AND clean) AS n_below_clean, count(*) FILTER (too_high AND dusty) AS n_above_dust
FROM metal_cells JOIN hours USING (stationcode, obs_time)
WHERE value IS NOT NULL
GROUP BY ALL
