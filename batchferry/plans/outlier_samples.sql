-- Labelled samples more than three standard deviations beyond their class's mean distance to its centroid.
WITH v AS (SELECT DISTINCT ON (sample_id) * FROM samples WHERE features IS NOT NULL AND len(features) = 64 AND NOT list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x)))),
l AS (SELECT * FROM v WHERE label IS NOT NULL),
e AS (SELECT label, generate_subscripts(features, 1) AS dim, CAST(unnest(features) AS DOUBLE) AS x FROM l),
c AS (SELECT label, list(m ORDER BY dim) AS centroid FROM (SELECT label, dim, avg(x) AS m FROM e GROUP BY 1, 2) GROUP BY label),
d AS (
    SELECT l.sample_id, l.label,
           sqrt(list_sum(list_transform(list_zip(l.features, c.centroid), lambda p: (CAST(p[1] AS DOUBLE) - p[2]) ** 2))) AS distance
    FROM l JOIN c USING (label)
),
s AS (SELECT label, avg(distance) AS mu, stddev_pop(distance) AS sigma FROM d GROUP BY label)
SELECT d.sample_id, d.label, d.distance, (d.distance - s.mu) / s.sigma AS z
FROM d JOIN s USING (label) WHERE d.distance > s.mu + 3 * s.sigma
