-- After the overwrite the dataset holds exactly the label-1 records.
SELECT * FROM records WHERE dataset_id = 1007 AND label = 1
