-- Endpoints whose upload was never logged or never committed.
WITH u AS (
    SELECT DISTINCT ON (upload_id) upload_id, lower(trim(status)) AS status FROM uploads
)
SELECT e.endpoint_id, e.upload_id, e.dataset_id,
       CASE WHEN u.status IS NULL THEN 'unknown_upload' ELSE 'not_committed' END AS reason
FROM endpoints e LEFT JOIN u USING (upload_id)
WHERE u.status IS NULL OR u.status <> 'committed'
