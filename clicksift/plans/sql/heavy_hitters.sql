WITH counts AS (
    SELECT 'ip' AS kind, ip, NULL::INTEGER AS app, NULL::INTEGER AS device, NULL::INTEGER AS os, NULL::INTEGER AS channel,
           count(*) AS n_clicks, count(*) FILTER (is_attributed = 1) AS n_attributed
    FROM train_clicks GROUP BY ip
    UNION ALL
    SELECT 'source', ip, app, device, os, channel, count(*), count(*) FILTER (is_attributed = 1)
    FROM train_clicks GROUP BY ALL
)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY n_clicks DESC, ip, app, device, os, channel)::INTEGER AS rank,
       ip, app, device, os, channel, n_clicks, n_attributed
FROM counts QUALIFY rank <= 100
