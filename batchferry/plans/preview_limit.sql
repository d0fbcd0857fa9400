-- The first ten records in a fully stated order.
SELECT * FROM records
ORDER BY rec_id NULLS FIRST, ingest_ts NULLS FIRST, event_ts NULLS FIRST, dataset_id NULLS FIRST,
         part_no NULLS FIRST, label NULLS FIRST, data NULLS FIRST, tag NULLS FIRST, body NULLS FIRST
LIMIT 10
