-- Per dataset: rows, rows more than an hour late, lower median and maximum lag in seconds.
WITH l AS (
    SELECT dataset_id, (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS lag FROM records
)
SELECT dataset_id, count(*) AS n_rows, count(*) FILTER (WHERE lag > 3600) AS n_late,
       quantile_disc(lag, 0.5) AS median_lag, max(lag) AS max_lag
FROM l GROUP BY dataset_id
