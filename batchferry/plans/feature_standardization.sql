-- Mean and population standard deviation of each dimension of the valid vectors.
WITH v AS (SELECT DISTINCT ON (sample_id) * FROM samples WHERE features IS NOT NULL AND len(features) = 64 AND NOT list_bool_or(list_transform(features, lambda x: x IS NULL OR isnan(x)))),
e AS (SELECT CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS dim, CAST(unnest(features) AS DOUBLE) AS x FROM v)
SELECT dim, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS std FROM e GROUP BY dim
