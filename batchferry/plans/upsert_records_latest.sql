-- The latest version of each rec_id by ingest_ts, ties to the row that sorts last.
SELECT rec_id, dataset_id, part_no, label, data, event_ts, ingest_ts, tag, body FROM (
    SELECT *, row_number() OVER (
        PARTITION BY rec_id
        ORDER BY ingest_ts DESC, event_ts DESC NULLS LAST, data DESC NULLS LAST, label DESC NULLS LAST,
                 part_no DESC NULLS LAST, dataset_id DESC NULLS LAST, tag DESC NULLS LAST, body DESC NULLS LAST) AS rn
    FROM records
) WHERE rn = 1
