-- Hourly event-time counts per dataset of rows that arrived at most two hours after their window closed.
WITH r AS (
    SELECT *, to_timestamp((epoch_us(event_ts) - ((epoch_us(event_ts) % 3600000000) + 3600000000) % 3600000000) / 1000000) AS window_start
    FROM records
), a AS (
    SELECT * FROM r WHERE epoch_us(ingest_ts) <= epoch_us(window_start) + 3 * 3600000000
)
SELECT dataset_id, window_start, count(*) AS n_rows,
       count(*) FILTER (WHERE data IS NOT NULL AND NOT isnan(data)) AS n_valued,
       sum(data) FILTER (WHERE data IS NOT NULL AND NOT isnan(data)) AS sum_data
FROM a GROUP BY 1, 2
