-- Every record, as often as it was put.
SELECT rec_id, dataset_id, part_no, label, data, event_ts, ingest_ts, tag, body FROM records
