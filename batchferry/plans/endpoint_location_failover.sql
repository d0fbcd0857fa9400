-- Where to read each endpoint from: first healthy listed service, or the home service for an empty list.
WITH h AS (
    SELECT regexp_replace(lower(uri), '/$', '') AS k, min(location_id) AS loc
    FROM services WHERE healthy GROUP BY 1
), listed AS (
    SELECT endpoint_id, unnest(locations) AS uri, generate_subscripts(locations, 1) AS pos
    FROM endpoints WHERE len(locations) > 0
), chosen AS (
    SELECT endpoint_id, arg_min(h.loc, listed.pos) AS loc
    FROM listed JOIN h ON regexp_replace(lower(listed.uri), '/$', '') = h.k
    GROUP BY endpoint_id
)
SELECT e.endpoint_id,
       CASE WHEN coalesce(len(e.locations), 0) = 0 THEN d.location_id ELSE c.loc END AS read_location_id,
       coalesce(len(e.locations), 0) = 0 AS via_origin,
       CAST(coalesce(len(e.locations), 0) AS INTEGER) AS n_candidates
FROM endpoints e LEFT JOIN chosen c USING (endpoint_id) LEFT JOIN datasets d USING (dataset_id)
