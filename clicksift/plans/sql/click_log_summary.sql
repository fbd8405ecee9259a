-- One-row size check of both click logs before and after deduplication.
WITH train AS (
    SELECT ip, app, device, os, channel, click_time, is_attributed,
           CAST(isodow(click_time) - 1 AS INT) AS weekday,
           CAST(hour(click_time) AS INT) AS hour
    FROM train_clicks
), rows AS (
    SELECT DISTINCT ip, app, device, os, channel, weekday, hour, is_attributed
    FROM train WHERE click_time IS NOT NULL
), test AS (
    SELECT DISTINCT ip, app, device, os, channel,
           CAST(isodow(click_time) - 1 AS INT) AS weekday,
           CAST(hour(click_time) AS INT) AS hour
    FROM test_clicks WHERE click_time IS NOT NULL
)
SELECT
    (SELECT CAST(count(*) AS BIGINT) FROM train WHERE click_time IS NOT NULL) AS n_clicks,
    (SELECT CAST(count(*) AS BIGINT) FROM train WHERE click_time IS NULL) AS n_null_time,
    (SELECT CAST(count(*) AS BIGINT) FROM train WHERE click_time IS NOT NULL AND is_attributed = 1) AS n_positive,
    (SELECT CAST(count(*) AS BIGINT) FROM rows) AS n_training_rows,
    (SELECT CAST(count(*) AS BIGINT) FROM rows WHERE is_attributed = 1) AS n_positive_training_rows,
    (SELECT CAST(count(*) AS BIGINT) FROM test_clicks WHERE click_time IS NOT NULL) AS n_scoring_clicks,
    (SELECT CAST(count(*) AS BIGINT) FROM test) AS n_scoring_rows,
    (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT weekday, hour FROM rows)) AS n_cells
