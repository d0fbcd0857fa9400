-- (label, data) per shard pmod(rec_id, 4), ordered, in batches of 1024.
WITH v AS (
    SELECT CAST(((rec_id % 4) + 4) % 4 AS INTEGER) AS shard, rec_id, rec_id % 2 AS label,
           row_number() OVER (PARTITION BY ((rec_id % 4) + 4) % 4 ORDER BY rec_id, ingest_ts, data, label) - 1 AS rn
    FROM records WHERE data IS NOT NULL AND NOT isnan(data)
)
SELECT shard, CAST(rn // 1024 AS INTEGER) AS batch_index, CAST(count(*) AS INTEGER) AS n_rows,
       min(rec_id) AS first_rec_id, CAST(count(*) FILTER (WHERE label = 1) AS INTEGER) AS n_label_one
FROM v GROUP BY shard, rn // 1024
