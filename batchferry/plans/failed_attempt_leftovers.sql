-- Uncommitted attempts that still left payloads behind.
WITH u AS (
    SELECT DISTINCT ON (upload_id) * REPLACE (lower(trim(status)) AS status) FROM uploads
), p AS (
    SELECT upload_id, count(DISTINCT batch_index) AS n FROM payloads GROUP BY 1
), done AS (
    SELECT DISTINCT write_id, partition_id FROM u WHERE status = 'committed'
)
SELECT u.upload_id, u.write_id, u.partition_id, u.status, p.n AS n_payloads,
       done.write_id IS NOT NULL AS sibling_committed
FROM u JOIN p USING (upload_id)
LEFT JOIN done ON done.write_id = u.write_id AND done.partition_id = u.partition_id
WHERE u.status <> 'committed'
