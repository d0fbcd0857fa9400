-- Per storage service: the uploads it received, how many committed or
-- failed, and when it last started one and last committed one.
WITH u AS (
    SELECT DISTINCT ON (upload_id) * REPLACE (lower(trim(status)) AS status) FROM uploads
), per AS (
    SELECT location_id,
           count(*) AS n_uploads,
           count(*) FILTER (WHERE status = 'committed') AS n_committed,
           count(*) FILTER (WHERE status = 'failed') AS n_failed,
           max(started_at) AS last_attempt_at,
           max(finished_at) FILTER (WHERE status = 'committed') AS last_commit_at
    FROM u GROUP BY 1
)
SELECT s.location_id, s.uri, s.zone, s.healthy,
       coalesce(p.n_uploads, 0) AS n_uploads,
       coalesce(p.n_committed, 0) AS n_committed,
       coalesce(p.n_failed, 0) AS n_failed,
       p.last_attempt_at, p.last_commit_at
FROM services s LEFT JOIN per p USING (location_id)
