-- Valid samples per shard, ordered by sample_id, in batches of 32.
WITH v AS (
    SELECT shard, sample_id, label,
           row_number() OVER (PARTITION BY shard ORDER BY sample_id) - 1 AS rn
    FROM samples
    WHERE features IS NOT NULL AND len(features) = 64
      AND NOT list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x)))
)
SELECT shard, CAST(rn // 32 AS INTEGER) AS batch_index, CAST(count(*) AS INTEGER) AS n_rows, 64 AS width,
       min(sample_id) AS first_sample_id, CAST(count(label) AS INTEGER) AS n_labelled
FROM v GROUP BY shard, rn // 32
