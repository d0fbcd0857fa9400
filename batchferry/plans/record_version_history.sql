-- Every version of each rec_id and when its next one arrived; of rows that share a version, the one that sorts last.
SELECT rec_id, dataset_id, part_no, label, data, event_ts, ingest_ts, tag, body,
       lead(ingest_ts) OVER (PARTITION BY rec_id ORDER BY ingest_ts) AS valid_to
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY rec_id, ingest_ts
        ORDER BY event_ts DESC NULLS LAST, data DESC NULLS LAST, label DESC NULLS LAST, part_no DESC NULLS LAST,
                 dataset_id DESC NULLS LAST, tag DESC NULLS LAST, body DESC NULLS LAST) AS rn
    FROM records
) WHERE rn = 1
