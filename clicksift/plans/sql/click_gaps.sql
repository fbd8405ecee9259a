WITH log AS (
    SELECT NULL::BIGINT AS click_id, ip, app, device, os, channel, click_time, is_attributed FROM train_clicks WHERE click_time IS NOT NULL
    UNION ALL
    SELECT click_id, ip, app, device, os, channel, click_time, NULL FROM test_clicks WHERE click_time IS NOT NULL
)
SELECT *,
       CASE WHEN count(*) OVER (PARTITION BY ip, device, click_time) > 1 THEN 0
            ELSE epoch(click_time - lag(click_time) OVER (PARTITION BY ip, device ORDER BY click_time)) END::DOUBLE AS seconds_since_previous,
       CASE WHEN count(*) OVER (PARTITION BY ip, device, click_time) > 1 THEN 0
            ELSE epoch(lead(click_time) OVER (PARTITION BY ip, device ORDER BY click_time) - click_time) END::DOUBLE AS seconds_to_next
FROM log
