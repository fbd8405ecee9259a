WITH parsed AS (
-- Typed scoring clicks from every valid data line of the accepted uploads.
WITH files AS (
    SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines, max(arrived_at) AS arrived_at,
           contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv' AS accepted
    FROM landed_lines GROUP BY file_name
),
heads AS (
    SELECT f.file_name, coalesce(h.columns, CAST([] AS VARCHAR[])) AS columns
    FROM files f LEFT JOIN (
        SELECT file_name,
               list_transform(regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
                              lambda x: lower(trim(CASE WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '"') AND ends_with(trim(x), '"')
                  THEN replace(substr(trim(x), 2, length(trim(x)) - 2), '""', '"') ELSE trim(x) END))) AS columns
        FROM landed_lines WHERE line_no = 1) h USING (file_name)
    WHERE f.accepted
),
checked AS (
    SELECT file_name, columns,
           list_sort(list_filter(['app', 'channel', 'click_time', 'device', 'ip', 'os'],
                                 lambda r: NOT list_contains(columns, r))) AS missing
    FROM heads
),
data AS (
    SELECT l.file_name, l.line_no, l.line, len(c.missing) = 0 AS header_ok, c.columns,
           len(c.columns) AS n_fields, regexp_replace(l.line, '\r$', '') AS text
    FROM landed_lines l JOIN checked c USING (file_name)
    WHERE l.line_no > 1
),
split AS (
    SELECT *, list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                  THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
    FROM data
),
raw AS (
    SELECT *, len(f) = n_fields AS count_ok,
           f[list_position(columns, 'ip')] AS r_ip, f[list_position(columns, 'app')] AS r_app,
           f[list_position(columns, 'device')] AS r_device, f[list_position(columns, 'os')] AS r_os,
           f[list_position(columns, 'channel')] AS r_channel,
           f[list_position(columns, 'click_time')] AS r_time,
           f[list_position(columns, 'click_id')] AS r_click_id,
           f[list_position(columns, 'is_attributed')] AS r_label
    FROM split
),
typed AS (
    SELECT file_name, line_no, line, header_ok, count_ok, text = '' AS blank, r_time AS raw_time,
           list_contains(columns, 'is_attributed') AS is_training,
           CASE WHEN regexp_matches(r_click_id, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(r_click_id) AS BIGINT) END AS click_id,
           CASE WHEN regexp_matches(r_ip, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(r_ip) AS BIGINT) END AS ip,
           CASE WHEN regexp_matches(r_app, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(r_app) AS INT) END AS app,
           CASE WHEN regexp_matches(r_device, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(r_device) AS INT) END AS device,
           CASE WHEN regexp_matches(r_os, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(r_os) AS INT) END AS os,
           CASE WHEN regexp_matches(r_channel, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(r_channel) AS INT) END AS channel,
           CASE WHEN regexp_matches(r_time, '^ *[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2} *$')
                  AND CAST(string_split_regex(trim(r_time), '[- :]')[6] AS INT) <= 59
             THEN TRY(make_timestamp(CAST(string_split_regex(trim(r_time), '[- :]')[1] AS BIGINT),
                                     CAST(string_split_regex(trim(r_time), '[- :]')[2] AS BIGINT),
                                     CAST(string_split_regex(trim(r_time), '[- :]')[3] AS BIGINT),
                                     CAST(string_split_regex(trim(r_time), '[- :]')[4] AS BIGINT),
                                     CAST(string_split_regex(trim(r_time), '[- :]')[5] AS BIGINT),
                                     CAST(string_split_regex(trim(r_time), '[- :]')[6] AS DOUBLE))) END AS click_time,
           CASE WHEN trim(r_label) IN ('0', '1') THEN CAST(trim(r_label) AS INT) END AS is_attributed
    FROM raw
),
classified AS (
    SELECT *, CASE WHEN blank THEN 'blank'
                   WHEN header_ok AND count_ok AND ip IS NOT NULL AND app IS NOT NULL AND device IS NOT NULL
                        AND os IS NOT NULL AND channel IS NOT NULL AND click_time IS NOT NULL THEN 'valid'
                   ELSE 'quarantined' END AS status
    FROM typed
)
SELECT file_name, line_no, click_id, ip, app, device, os, channel, click_time
FROM classified WHERE status = 'valid'
), clicks AS (
    SELECT DISTINCT ip, app, device, os, channel, click_time FROM parsed
), marked AS (
    SELECT ip, click_time,
           coalesce(click_time - lag(click_time) OVER w > INTERVAL 600 SECONDS, true)::INTEGER AS apart
    FROM clicks WINDOW w AS (PARTITION BY ip ORDER BY click_time)
), runs AS (
    SELECT ip, click_time, sum(apart) OVER (PARTITION BY ip ORDER BY click_time ROWS UNBOUNDED PRECEDING) AS run
    FROM marked
)
SELECT ip, min(click_time) AS first_click_time, max(click_time) AS last_click_time, count(*) AS n_clicks
FROM runs GROUP BY ip, run HAVING count(*) > 1
