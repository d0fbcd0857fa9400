-- The latest registration of each upload's stream.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY registered_at DESC, endpoint_id DESC) AS rn,
           count(*) OVER (PARTITION BY upload_id) AS n_registrations
    FROM endpoints
)
SELECT upload_id, endpoint_id, dataset_id, locations, registered_at, n_registrations FROM r WHERE rn = 1
