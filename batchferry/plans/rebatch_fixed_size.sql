-- Batches of exactly 12000 rows per part_no, the last one shorter.
WITH c AS (SELECT part_no, count(*) AS n FROM records GROUP BY 1),
b AS (SELECT part_no, n, unnest(range(0, CAST(ceil(n / 12000) AS BIGINT))) AS i FROM c)
SELECT part_no, CAST(i AS INTEGER) AS batch_index, least(12000, n - i * 12000)::BIGINT AS n_rows FROM b
