-- Logistic weights after five full-batch gradient steps (step 0.1, L2 0.1, no intercept).
WITH RECURSIVE rows AS (
    SELECT DISTINCT ip, app, device, os, channel,
           CAST(isodow(click_time) - 1 AS INT) AS weekday,
           CAST(hour(click_time) AS INT) AS hour, is_attributed
    FROM train_clicks WHERE click_time IS NOT NULL
), cells AS (SELECT DISTINCT weekday, hour FROM rows),
seg AS (
    SELECT weekday, hour, centre_id FROM (
        SELECT c.weekday, c.hour, s.centre_id,
               row_number() OVER (PARTITION BY c.weekday, c.hour
                                  ORDER BY (c.weekday - s.weekday) * (c.weekday - s.weekday)
                                           + (c.hour - s.hour) * (c.hour - s.hour), s.centre_id) AS rn
        FROM cells c, saved_centres s) WHERE rn = 1
),
x AS (
    SELECT CAST(ip AS DOUBLE) AS x1, CAST(app AS DOUBLE) AS x2, CAST(device AS DOUBLE) AS x3,
           CAST(os AS DOUBLE) AS x4, CAST(channel AS DOUBLE) AS x5, CAST(weekday AS DOUBLE) AS x6,
           CAST(hour AS DOUBLE) AS x7, CAST(KMeans_feature AS DOUBLE) AS x8, CAST(is_attributed AS DOUBLE) AS y
    FROM (SELECT r.ip, r.app, r.device, r.os, r.channel, r.weekday, r.hour, seg.centre_id AS KMeans_feature,
                 r.is_attributed FROM rows r JOIN seg USING (weekday, hour))
),
descent(t, w, done) AS (
    SELECT 0, CAST([0, 0, 0, 0, 0, 0, 0, 0] AS DOUBLE[]), false
    UNION ALL
    SELECT t + 1, nw,
           t + 1 > 1 AND sqrt(list_sum(list_transform(range(1, 9), lambda i: (nw[i] - w[i]) * (nw[i] - w[i]))))
                         < 0.001 * greatest(sqrt(list_sum(list_transform(nw, lambda v: v * v))), 1.0)
    FROM (
        SELECT t, w, list_transform(range(1, 9), lambda i:
                   w[i] * (1.0 - (0.1 / sqrt(t + 1)) * 0.1) - (0.1 / sqrt(t + 1)) * g[i]) AS nw
        FROM (
            SELECT t, w, (SELECT [avg(mult * x1), avg(mult * x2), avg(mult * x3), avg(mult * x4), avg(mult * x5), avg(mult * x6), avg(mult * x7), avg(mult * x8)]
                          FROM (SELECT 1.0 / (1.0 + exp(-(w[1] * x1 + w[2] * x2 + w[3] * x3 + w[4] * x4 + w[5] * x5 + w[6] * x6 + w[7] * x7 + w[8] * x8))) - y AS mult, * FROM x, (SELECT w) AS cur)) AS g
            FROM descent WHERE t < 5 AND NOT done
        )
    )
)
SELECT CAST(i - 1 AS INT) AS "index",
       ['ip', 'app', 'device', 'os', 'channel', 'weekday', 'hour', 'KMeans_feature'][i] AS feature,
       w[i] AS weight
FROM (SELECT w FROM descent ORDER BY t DESC LIMIT 1), range(1, 9) AS r(i)
