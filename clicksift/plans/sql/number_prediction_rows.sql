-- Default predictions numbered from 0 in ascending feature order.
WITH rows AS (
    SELECT DISTINCT ip, app, device, os, channel,
           CAST(isodow(click_time) - 1 AS INT) AS weekday,
           CAST(hour(click_time) AS INT) AS hour
    FROM test_clicks WHERE click_time IS NOT NULL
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
seg_rows AS (SELECT r.*, seg.centre_id AS KMeans_feature FROM rows r JOIN seg USING (weekday, hour))
SELECT CAST(row_number() OVER (ORDER BY r.ip, r.app, r.device, r.os, r.channel, r.weekday, r.hour) - 1 AS BIGINT)
           AS row_index,
       r.ip, r.app, r.device, r.os, r.channel, r.weekday, r.hour, r.KMeans_feature,
       CAST(CASE WHEN (m.weights[1] * r.ip + m.weights[2] * r.app + m.weights[3] * r.device + m.weights[4] * r.os
           + m.weights[5] * r.channel + m.weights[6] * r.weekday + m.weights[7] * r.hour
           + m.weights[8] * r.KMeans_feature) > 0 THEN 1 ELSE 0 END AS INT) AS result
FROM seg_rows r, models m
WHERE m.model_name = 'LRlbfgs' AND m.clustering
