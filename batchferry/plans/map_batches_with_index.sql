-- Rows placed by pmod(rec_id, 4) are processed in that partition.
SELECT rec_id, CAST(((rec_id % 4) + 4) % 4 AS INTEGER) AS partition_index FROM records
