-- rec_id and its parity label.
SELECT rec_id, rec_id % 2 AS label FROM records
