-- Per service: home datasets, committed uploads and what they stored.
WITH u AS (
    SELECT DISTINCT ON (upload_id) * REPLACE (lower(trim(status)) AS status) FROM uploads
), homes AS (
    SELECT location_id, count(*) AS n FROM datasets GROUP BY 1
), stored AS (
    SELECT location_id, count(*) AS n, sum(n_rows) AS r, sum(n_bytes) AS b
    FROM u WHERE status = 'committed' GROUP BY 1
)
SELECT s.location_id, s.uri, coalesce(h.n, 0) AS n_home_datasets, coalesce(st.n, 0) AS n_committed,
       coalesce(st.r, 0) AS n_rows, coalesce(st.b, 0) AS n_bytes
FROM services s LEFT JOIN homes h USING (location_id) LEFT JOIN stored st USING (location_id)
