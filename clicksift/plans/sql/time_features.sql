-- Every click with a click time, with weekday (Monday 0) and hour.
SELECT ip, app, device, os, channel, click_time,
       CAST(isodow(click_time) - 1 AS INT) AS weekday,
       CAST(hour(click_time) AS INT) AS hour,
       is_attributed
FROM train_clicks
WHERE click_time IS NOT NULL
