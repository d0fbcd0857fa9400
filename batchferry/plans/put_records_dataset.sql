-- The rows read back equal the dataset's records.
SELECT * FROM records WHERE dataset_id = 1007
