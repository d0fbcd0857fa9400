-- Per dataset: distinct streams, readable ones, committed ones, and both.
WITH h AS (
    SELECT regexp_replace(lower(uri), '/$', '') AS k FROM services WHERE healthy
), listed AS (
    SELECT endpoint_id, unnest(locations) AS uri FROM endpoints WHERE len(locations) > 0
), reachable AS (
    SELECT DISTINCT endpoint_id FROM listed JOIN h ON regexp_replace(lower(listed.uri), '/$', '') = h.k
), ep AS (
    SELECT e.endpoint_id, e.upload_id, e.dataset_id,
           CASE WHEN coalesce(len(e.locations), 0) = 0 THEN d.location_id IS NOT NULL
                ELSE r.endpoint_id IS NOT NULL END AS readable
    FROM endpoints e LEFT JOIN datasets d USING (dataset_id) LEFT JOIN reachable r USING (endpoint_id)
), u AS (
    SELECT DISTINCT ON (upload_id) upload_id, lower(trim(status)) AS status FROM uploads
), s AS (
    SELECT ep.dataset_id, ep.upload_id, bool_or(readable) AS readable, coalesce(any_value(u.status), '') = 'committed' AS committed
    FROM ep LEFT JOIN u USING (upload_id) GROUP BY 1, 2
), per AS (
    SELECT dataset_id, count(*) AS n_streams, count(*) FILTER (WHERE readable) AS n_readable,
           count(*) FILTER (WHERE committed) AS n_committed,
           count(*) FILTER (WHERE readable AND committed) AS n_readable_committed
    FROM s GROUP BY 1
)
SELECT d.dataset_id, coalesce(n_streams, 0)::BIGINT AS n_streams, coalesce(n_readable, 0)::BIGINT AS n_readable,
       coalesce(n_committed, 0)::BIGINT AS n_committed, coalesce(n_readable_committed, 0)::BIGINT AS n_readable_committed
FROM datasets d LEFT JOIN per USING (dataset_id)
