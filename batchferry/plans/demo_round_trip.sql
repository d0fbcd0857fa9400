-- The rows read back equal the projection of records.
SELECT rec_id % 2 AS label, data FROM records
