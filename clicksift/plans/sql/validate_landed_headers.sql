-- Header names, missing required names and kind of every accepted upload.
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
)
SELECT file_name, columns, missing, len(missing) = 0 AS valid,
       list_contains(columns, 'click_id') AS has_click_id,
       list_contains(columns, 'is_attributed') AS is_training
FROM checked
