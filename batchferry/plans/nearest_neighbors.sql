-- The five nearest training samples of the same dataset for each test sample.
WITH v AS (SELECT DISTINCT ON (sample_id) * FROM samples WHERE features IS NOT NULL AND len(features) = 64 AND NOT list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x)))),
q AS (SELECT sample_id, dataset_id, features FROM v WHERE split = 'test'),
c AS (SELECT sample_id, dataset_id, features FROM v WHERE split = 'train'),
d AS (
    SELECT q.sample_id, c.sample_id AS neighbor_id,
           sqrt(list_sum(list_transform(list_zip(q.features, c.features),
                lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) ** 2))) AS distance
    FROM q JOIN c USING (dataset_id)
),
r AS (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY distance, neighbor_id) AS rank FROM d)
SELECT sample_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM r WHERE rank <= 5
