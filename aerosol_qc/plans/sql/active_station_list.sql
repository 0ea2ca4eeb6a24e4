WITH activity AS (
    SELECT strftime(lst, '%Y%m') AS month_key, stationcode,
           try_cast(regexp_extract(stationcode, '^ *([0-9]{1,18})(\.0)? *$', 1) AS BIGINT) AS station_number,
           count(value) AS n_values
    FROM readings
    WHERE stationcode IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, s.stationcode IS NOT NULL AS listed, longitude, latitude
FROM activity a LEFT JOIN stations s ON station_number = s.stationcode
