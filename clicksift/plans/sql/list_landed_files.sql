-- Every uploaded file with line count, arrival, CSV decision and LRlbfgs output name.
WITH files AS (
    SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines, max(arrived_at) AS arrived_at,
           contains(file_name, '.') AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv' AS accepted
    FROM landed_lines GROUP BY file_name
)
SELECT file_name, n_lines, arrived_at, accepted,
       CASE WHEN accepted THEN file_name || '_LRlbfgs_predicted.csv' END AS output_name
FROM files
