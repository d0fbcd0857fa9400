-- Records that are not older than their dataset's retention period on 1 April 2026.
SELECT rec_id, r.dataset_id, part_no, label, data, event_ts, ingest_ts, tag, body
FROM records r LEFT JOIN datasets d ON r.dataset_id = d.dataset_id
WHERE retention_days IS NULL OR event_ts >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - retention_days * INTERVAL 24 HOUR
