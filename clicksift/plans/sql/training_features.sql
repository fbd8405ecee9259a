-- Distinct (seven features, label) rows of clicks with a click time.
SELECT DISTINCT ip, app, device, os, channel,
       CAST(isodow(click_time) - 1 AS INT) AS weekday,
       CAST(hour(click_time) AS INT) AS hour,
       is_attributed
FROM train_clicks
WHERE click_time IS NOT NULL
