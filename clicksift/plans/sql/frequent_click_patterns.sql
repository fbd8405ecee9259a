WITH total AS (
    SELECT count(*)::DOUBLE AS n FROM train_clicks
), counts AS (
    SELECT app, device, os, channel, grouping(app, device, os, channel) AS open,
           count(*) AS n_clicks, count(*) FILTER (is_attributed = 1) AS n_attributed
    FROM train_clicks GROUP BY CUBE (app, device, os, channel)
)
SELECT c.app, c.device, c.os, c.channel, c.n_clicks, c.n_attributed,
       c.n_clicks / n / (coalesce(a.n_clicks / n, 1) * coalesce(d.n_clicks / n, 1) * coalesce(o.n_clicks / n, 1) * coalesce(h.n_clicks / n, 1)) AS lift
FROM counts c CROSS JOIN total
LEFT JOIN counts a ON a.open = 7 AND a.app = c.app
LEFT JOIN counts d ON d.open = 11 AND d.device = c.device
LEFT JOIN counts o ON o.open = 13 AND o.os = c.os
LEFT JOIN counts h ON h.open = 14 AND h.channel = c.channel
WHERE bit_count(c.open::INTEGER) <= 2 AND c.n_clicks >= 0.001 * n
