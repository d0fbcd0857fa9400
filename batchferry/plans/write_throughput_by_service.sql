-- Hourly committed upload throughput per service.
WITH u AS (
    SELECT DISTINCT ON (upload_id) * REPLACE (lower(trim(status)) AS status) FROM uploads
), c AS (
    SELECT *, to_timestamp((epoch_us(started_at) - epoch_us(started_at) % 3600000000) / 1000000) AS hour,
           coalesce((epoch_us(finished_at) - epoch_us(started_at)) / 1e6, 0.0) AS busy
    FROM u WHERE status = 'committed'
)
SELECT location_id, hour, count(*) AS n_uploads, sum(n_rows) AS n_rows, sum(n_bytes) AS n_bytes,
       sum(busy) AS busy_seconds,
       CASE WHEN sum(busy) <> 0 THEN sum(n_rows) / sum(busy) END AS rows_per_second
FROM c GROUP BY location_id, hour
