-- Failed and aborted attempts by error class (first line's text before ':') and target service.
WITH u AS (
    SELECT DISTINCT ON (upload_id) * REPLACE (lower(trim(status)) AS status) FROM uploads
), c AS (
    SELECT *, split_part(error, chr(10), 1) AS first_line FROM u WHERE status IN ('failed', 'aborted')
)
SELECT CASE WHEN contains(first_line, ':') THEN trim(split_part(first_line, ':', 1)) END AS error_class,
       location_id,
       count(DISTINCT upload_id) AS n_attempts,
       count(DISTINCT write_id) AS n_writes,
       count(DISTINCT dataset_id) AS n_datasets
FROM c GROUP BY 1, 2
