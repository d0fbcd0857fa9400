-- Last committed upload and last ingested record of every dataset.
WITH u AS (
    SELECT DISTINCT ON (upload_id) * REPLACE (lower(trim(status)) AS status) FROM uploads
), c AS (
    SELECT dataset_id, max(finished_at) AS last_commit_at, count(DISTINCT upload_id) AS n
    FROM u WHERE status = 'committed' GROUP BY 1
), r AS (
    SELECT dataset_id, max(ingest_ts) AS last_ingest_at FROM records GROUP BY 1
)
SELECT d.dataset_id, d.descriptor, c.last_commit_at, coalesce(c.n, 0) AS n_committed, r.last_ingest_at
FROM datasets d LEFT JOIN c USING (dataset_id) LEFT JOIN r USING (dataset_id)
