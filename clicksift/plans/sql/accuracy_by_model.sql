-- Accuracy of each saved linear model on the training rows (0.0 when none right).
WITH rows AS (
    SELECT DISTINCT ip, app, device, os, channel,
           CAST(isodow(click_time) - 1 AS INT) AS weekday,
           CAST(hour(click_time) AS INT) AS hour, is_attributed
    FROM train_clicks WHERE click_time IS NOT NULL
),
cells AS (SELECT DISTINCT weekday, hour FROM rows),
seg AS (
    SELECT weekday, hour, CAST(centre_id AS INT) AS centre_id FROM (
        SELECT c.weekday, c.hour, s.centre_id,
               row_number() OVER (PARTITION BY c.weekday, c.hour
                                  ORDER BY (c.weekday - s.weekday) * (c.weekday - s.weekday)
                                           + (c.hour - s.hour) * (c.hour - s.hour), s.centre_id) AS rn
        FROM cells c, saved_centres s) WHERE rn = 1
),
models AS (SELECT DISTINCT model_name, clustering, weights FROM saved_weights),
seg_rows AS (SELECT r.*, seg.centre_id AS KMeans_feature FROM rows r JOIN seg USING (weekday, hour)),
scored AS (
    SELECT m.model_name, m.clustering, r.is_attributed,
           CASE WHEN (m.weights[1] * r.ip + m.weights[2] * r.app + m.weights[3] * r.device + m.weights[4] * r.os
           + m.weights[5] * r.channel + m.weights[6] * r.weekday + m.weights[7] * r.hour
           + CASE WHEN m.clustering THEN m.weights[8] * r.KMeans_feature ELSE 0.0 END) > 0 THEN 1 ELSE 0 END AS result
    FROM seg_rows r, models m
)
SELECT model_name, clustering, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(CASE WHEN result = is_attributed THEN 1 ELSE 0 END) AS BIGINT) AS n_correct,
       CAST(sum(CASE WHEN result = is_attributed THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS accuracy
FROM scored GROUP BY 1, 2
