-- Current state of every written partition.
WITH u AS (
    SELECT DISTINCT ON (upload_id) * REPLACE (lower(trim(status)) AS status) FROM uploads
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY write_id, partition_id
                                 ORDER BY attempt DESC, started_at DESC, upload_id DESC) AS rn
    FROM u
)
SELECT write_id, partition_id, min(dataset_id) AS dataset_id, count(DISTINCT upload_id) AS n_attempts,
       max(attempt) AS latest_attempt, max(CASE WHEN rn = 1 THEN status END) AS latest_status,
       bool_or(status = 'committed') AS committed
FROM ranked GROUP BY write_id, partition_id
