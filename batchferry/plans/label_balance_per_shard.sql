-- Distinct samples per shard, split and label.
SELECT shard, split, label, count(DISTINCT sample_id) AS n_samples FROM samples GROUP BY 1, 2, 3
