-- Per dataset: rows, distinct rows, repeats, record ids and ids with several versions.
WITH d AS (
    SELECT dataset_id, rec_id, count(*) AS copies
    FROM records GROUP BY rec_id, dataset_id, part_no, label, data, event_ts, ingest_ts, tag, body
), i AS (
    SELECT dataset_id, rec_id, sum(copies) AS rows_, count(*) AS versions FROM d GROUP BY 1, 2
)
SELECT dataset_id, sum(rows_)::BIGINT AS n_rows, sum(versions)::BIGINT AS n_distinct_rows,
       (sum(rows_) - sum(versions))::BIGINT AS n_repeats, count(*) AS n_rec_ids,
       count(*) FILTER (WHERE versions > 1) AS n_versioned
FROM i GROUP BY dataset_id
