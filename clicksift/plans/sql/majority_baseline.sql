-- Accuracy of always predicting the label held by more training rows (0 on a tie).
WITH rows AS (
    SELECT DISTINCT ip, app, device, os, channel,
           CAST(isodow(click_time) - 1 AS INT) AS weekday,
           CAST(hour(click_time) AS INT) AS hour, is_attributed
    FROM train_clicks WHERE click_time IS NOT NULL
), counts AS (
    SELECT count(*) AS n, sum(CASE WHEN is_attributed = 1 THEN 1 ELSE 0 END) AS n1 FROM rows
)
SELECT CAST(CASE WHEN n1 > n - n1 THEN 1 ELSE 0 END AS INT) AS majority_label,
       CAST(n AS BIGINT) AS n,
       CAST(CASE WHEN n1 > n - n1 THEN n1 ELSE n - n1 END AS BIGINT) AS n_majority,
       CAST(CASE WHEN n1 > n - n1 THEN n1 ELSE n - n1 END AS DOUBLE) / n AS accuracy
FROM counts
