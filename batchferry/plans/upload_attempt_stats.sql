-- Writes, partitions, attempts by outcome and the retry rate per dataset.
WITH u AS (
    SELECT DISTINCT ON (upload_id) * REPLACE (lower(trim(status)) AS status) FROM uploads
)
SELECT dataset_id,
       count(DISTINCT write_id) AS n_writes,
       count(DISTINCT (write_id, partition_id)) AS n_partitions,
       count(DISTINCT upload_id) AS n_attempts,
       count(*) FILTER (WHERE status = 'committed') AS n_committed,
       count(*) FILTER (WHERE status = 'failed') AS n_failed,
       count(*) FILTER (WHERE status = 'aborted') AS n_aborted,
       count(*) FILTER (WHERE status = 'running') AS n_running,
       (count(DISTINCT upload_id) - count(DISTINCT (write_id, partition_id)))::DOUBLE
           / count(DISTINCT (write_id, partition_id)) AS retry_rate
FROM u GROUP BY dataset_id
