-- Mean vector of each class over valid labelled samples.
WITH v AS (SELECT DISTINCT ON (sample_id) * FROM samples WHERE features IS NOT NULL AND len(features) = 64 AND NOT list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x)))),
e AS (SELECT label, generate_subscripts(features, 1) AS dim, CAST(unnest(features) AS DOUBLE) AS x FROM v WHERE label IS NOT NULL),
m AS (SELECT label, dim, avg(x) AS m, count(*) AS n FROM e GROUP BY 1, 2)
SELECT label, max(n) AS n, list(m ORDER BY dim) AS centroid FROM m GROUP BY label
