WITH ranged AS (
    SELECT *, min(oc) OVER same AS oc_lo, max(oc) OVER same AS oc_hi, min(ec) OVER same AS ec_lo,
           max(ec) OVER same AS ec_hi
    FROM carbon_hours
    WINDOW same AS (PARTITION BY stationcode)
)
SELECT stationcode, label,
       if(oc_hi = oc_lo, 0, least(floor(10 * (oc - oc_lo) / (oc_hi - oc_lo)), 9))::INT AS oc_bin,
       if(ec_hi = ec_lo, 0, least(floor(10 * (ec - ec_lo) / (ec_hi - ec_lo)), 9))::INT AS ec_bin, count(*) AS n
FROM ranged
GROUP BY ALL
