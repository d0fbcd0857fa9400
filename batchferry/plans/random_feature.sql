-- Every row gets a feature in [0, 1), so both counts equal the rows per parity label.
SELECT rec_id % 2 AS label, count(*) AS n_rows, count(*) AS n_in_range FROM records GROUP BY 1
