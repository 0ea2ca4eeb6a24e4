WITH binned AS (
    SELECT stationcode, measure, min(value) OVER same AS lo, max(value) OVER same AS hi,
           if(hi = lo, 0, least(floor(10 * (value - lo) / (hi - lo)), 9))::INT AS bin
    FROM cells
    WHERE measure IN ('pm10', 'pm25', 'oc', 'ec', 'ca', 'si', 'fe') AND value IS NOT NULL
    WINDOW same AS (PARTITION BY stationcode, measure)
)
SELECT stationcode, measure, bin, lo + bin * (hi - lo) / 10 AS bin_low, lo + (bin + 1) * (hi - lo) / 10 AS bin_high,
       count(*) AS n
FROM binned
GROUP BY ALL
