-- Code points in each record's body.
SELECT rec_id, CAST(length(body) AS BIGINT) AS n_chars FROM records
