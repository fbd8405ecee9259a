-- Training rows with the nearest saved centre (lowest id on a tie) as eighth feature.
WITH rows AS (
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
)
SELECT r.ip, r.app, r.device, r.os, r.channel, r.weekday, r.hour,
       CAST(seg.centre_id AS INT) AS KMeans_feature, r.is_attributed
FROM rows r JOIN seg USING (weekday, hour)
