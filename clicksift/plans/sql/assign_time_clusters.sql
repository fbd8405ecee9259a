-- Each weekday-hour seen in either click log with its nearest saved centre
-- (lowest id on a tie) and the Euclidean distance to it.
WITH cells AS (
    SELECT DISTINCT CAST(isodow(click_time) - 1 AS INT) AS weekday, CAST(hour(click_time) AS INT) AS hour
    FROM train_clicks WHERE click_time IS NOT NULL
    UNION
    SELECT DISTINCT CAST(isodow(click_time) - 1 AS INT), CAST(hour(click_time) AS INT)
    FROM test_clicks WHERE click_time IS NOT NULL
), ranked AS (
    SELECT c.weekday, c.hour, s.centre_id,
           (c.weekday - s.weekday) * (c.weekday - s.weekday) + (c.hour - s.hour) * (c.hour - s.hour) AS d2,
           row_number() OVER (PARTITION BY c.weekday, c.hour
                              ORDER BY (c.weekday - s.weekday) * (c.weekday - s.weekday)
                                       + (c.hour - s.hour) * (c.hour - s.hour), s.centre_id) AS rn
    FROM cells c, saved_centres s
)
SELECT weekday, hour, CAST(centre_id AS INT) AS centre_id, sqrt(d2) AS distance
FROM ranked WHERE rn = 1
