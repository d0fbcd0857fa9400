-- One readable stream per upload, with all replica locations in order of first appearance.
WITH kept AS (
    SELECT upload_id, arg_min(dataset_id, endpoint_id) AS dataset_id, min(endpoint_id) AS kept_endpoint_id,
           count(*) AS n_endpoints
    FROM endpoints GROUP BY 1
), listed AS (
    SELECT upload_id, endpoint_id, regexp_replace(lower(unnest(locations)), '/$', '') AS norm,
           generate_subscripts(locations, 1) AS pos
    FROM endpoints
), firsts AS (
    SELECT upload_id, norm, min(endpoint_id * 100000 + pos) AS o FROM listed GROUP BY 1, 2
), locs AS (
    SELECT upload_id, list(norm ORDER BY o) AS locations FROM firsts GROUP BY 1
)
SELECT k.upload_id, k.dataset_id, k.kept_endpoint_id, k.n_endpoints,
       coalesce(l.locations, []::VARCHAR[]) AS locations
FROM kept k LEFT JOIN locs l USING (upload_id)
