-- Distinct seven-feature rows of the clicks to score.
SELECT DISTINCT ip, app, device, os, channel,
       CAST(isodow(click_time) - 1 AS INT) AS weekday,
       CAST(hour(click_time) AS INT) AS hour
FROM test_clicks
WHERE click_time IS NOT NULL
