-- Committed uploads with the batches that arrived for them, and since when.
SELECT u.upload_id, u.dataset_id, count(DISTINCT p.batch_index) AS n_batches, min(p.received_at) AS first_received_at
FROM (SELECT DISTINCT upload_id, dataset_id FROM uploads WHERE lower(trim(status)) = 'committed') u
LEFT JOIN payloads p ON p.upload_id = u.upload_id
GROUP BY ALL
