-- Feature combinations seen with both labels, with click and positive counts.
WITH clicks AS (
    SELECT ip, app, device, os, channel,
           CAST(isodow(click_time) - 1 AS INT) AS weekday,
           CAST(hour(click_time) AS INT) AS hour, is_attributed
    FROM train_clicks WHERE click_time IS NOT NULL
)
SELECT ip, app, device, os, channel, weekday, hour,
       CAST(count(*) AS BIGINT) AS n_clicks,
       CAST(sum(CASE WHEN is_attributed = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive
FROM clicks
GROUP BY ip, app, device, os, channel, weekday, hour
HAVING sum(CASE WHEN is_attributed = 1 THEN 1 ELSE 0 END) > 0
   AND sum(CASE WHEN is_attributed = 0 THEN 1 ELSE 0 END) > 0
