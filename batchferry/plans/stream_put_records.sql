-- After the whole table has passed, the stored rows equal the input.
SELECT * FROM records
