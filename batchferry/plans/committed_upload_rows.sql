-- The committed attempt that counts for each written partition.
WITH u AS (
    SELECT DISTINCT ON (upload_id) * REPLACE (lower(trim(status)) AS status) FROM uploads
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY write_id, partition_id
                                 ORDER BY attempt, finished_at NULLS LAST, upload_id) AS rn
    FROM u WHERE status = 'committed'
)
SELECT write_id, partition_id, dataset_id, upload_id, attempt, n_rows FROM ranked WHERE rn = 1
