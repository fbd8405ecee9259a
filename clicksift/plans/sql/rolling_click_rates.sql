WITH log AS (
    SELECT NULL::BIGINT AS click_id, ip, app, device, os, channel, click_time, is_attributed FROM train_clicks WHERE click_time IS NOT NULL
    UNION ALL
    SELECT click_id, ip, app, device, os, channel, click_time, NULL FROM test_clicks WHERE click_time IS NOT NULL
)
SELECT *,
       count(*) OVER (PARTITION BY ip ORDER BY click_time
                      RANGE BETWEEN INTERVAL 3600 SECONDS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS clicks_hour_before
FROM log
