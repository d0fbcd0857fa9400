-- Attempts beyond the counted committed attempt of each partition, and what they sent.
WITH u AS (
    SELECT DISTINCT ON (upload_id) * REPLACE (lower(trim(status)) AS status) FROM uploads
), counted AS (
    SELECT upload_id FROM (
        SELECT upload_id, row_number() OVER (PARTITION BY write_id, partition_id
                                             ORDER BY attempt, finished_at NULLS LAST, upload_id) AS rn
        FROM u WHERE status = 'committed'
    ) WHERE rn = 1
), f AS (
    SELECT u.*, c.upload_id IS NULL AS extra FROM u LEFT JOIN counted c USING (upload_id)
)
SELECT dataset_id,
       count(DISTINCT (write_id, partition_id)) AS n_partitions,
       count(*) FILTER (WHERE extra) AS n_uncounted_attempts,
       coalesce(sum(n_rows) FILTER (WHERE extra), 0)::BIGINT AS rows_resent
FROM f GROUP BY dataset_id
