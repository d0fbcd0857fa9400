-- Both overlapping slices, duplicates kept.
SELECT * FROM records WHERE dataset_id = 1007
UNION ALL
SELECT * FROM records WHERE part_no = 0
