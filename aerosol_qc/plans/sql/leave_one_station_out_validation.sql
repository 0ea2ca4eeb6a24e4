WITH models AS (
    SELECT held_out AS stationcode, label AS class, name,
           sum(count(*)) OVER (PARTITION BY held_out, name)::BIGINT AS n_train,
           ln(count(*) / n_train) AS prior,
           ln((sum(value) + 1) / (sum(sum(value)) OVER (PARTITION BY held_out, label) + 8)) AS weight
    FROM carbon_features JOIN (SELECT DISTINCT stationcode AS held_out FROM carbon_hours) ON stationcode <> held_out
    WHERE oc_place > 6
    GROUP BY held_out, label, name
),
predictions AS (
    SELECT stationcode, n_train, label, class AS prediction
    FROM carbon_features JOIN models USING (stationcode, name)
    GROUP BY stationcode, obs_time, n_train, label, class, prior
    QUALIFY row_number() OVER (PARTITION BY stationcode, obs_time ORDER BY prior + sum(value * weight) DESC, class) = 1
)
SELECT stationcode, n_train, count(*) FILTER (prediction = 1 AND label = 1) AS tp,
       count(*) FILTER (prediction = 1 AND label = 0) AS fp, count(*) FILTER (prediction = 0 AND label = 1) AS fn,
       count(*) FILTER (prediction = 0 AND label = 0) AS tn, avg((prediction = label)::INT) AS accuracy
FROM predictions
GROUP BY ALL
