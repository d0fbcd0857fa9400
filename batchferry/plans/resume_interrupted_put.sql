-- Partitions of each put call with no committed attempt, and the attempt number to re-send them with.
WITH u AS (
    SELECT DISTINCT ON (upload_id) * REPLACE (lower(trim(status)) AS status) FROM uploads
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY write_id, partition_id
                                 ORDER BY attempt DESC, started_at DESC, upload_id DESC) AS rn
    FROM u
)
SELECT write_id, partition_id, min(dataset_id) AS dataset_id,
       count(DISTINCT upload_id) AS n_attempts,
       max(CASE WHEN rn = 1 THEN status END) AS last_status,
       CAST(max(attempt) + 1 AS INTEGER) AS next_attempt
FROM ranked
GROUP BY write_id, partition_id
HAVING NOT bool_or(status = 'committed')
