-- Labelled clicks with a click time, attributed_time dropped, repeats kept.
SELECT ip, app, device, os, channel, click_time, is_attributed
FROM train_clicks
WHERE click_time IS NOT NULL
