-- Records that arrived more than an hour after they happened.
SELECT *, (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS lag_seconds
FROM records WHERE (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 > 3600
