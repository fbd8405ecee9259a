-- Training rows and positives per weekday-hour cell, with the cell's nearest saved centre.
WITH rows AS (
    SELECT DISTINCT ip, app, device, os, channel,
           CAST(isodow(click_time) - 1 AS INT) AS weekday,
           CAST(hour(click_time) AS INT) AS hour, is_attributed
    FROM train_clicks WHERE click_time IS NOT NULL
), cells AS (
    SELECT weekday, hour, CAST(count(*) AS BIGINT) AS n_rows,
           CAST(sum(CASE WHEN is_attributed = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive
    FROM rows GROUP BY weekday, hour
), ranked AS (
    SELECT c.*, s.centre_id,
           row_number() OVER (PARTITION BY c.weekday, c.hour
                              ORDER BY (c.weekday - s.weekday) * (c.weekday - s.weekday)
                                       + (c.hour - s.hour) * (c.hour - s.hour), s.centre_id) AS rn
    FROM cells c, saved_centres s
)
SELECT weekday, hour, n_rows, n_positive, CAST(centre_id AS INT) AS centre_id
FROM ranked WHERE rn = 1
