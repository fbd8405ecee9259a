-- Clicks to score with a click time, click_id dropped, repeats kept.
SELECT ip, app, device, os, channel, click_time
FROM test_clicks
WHERE click_time IS NOT NULL
