-- Exchanging under equal names returns the uploaded rows.
SELECT * FROM records WHERE dataset_id = 1007
