-- Per parity label: rows, valued rows and the sum of data in integer hundredths.
SELECT rec_id % 2 AS label, count(*) AS n_rows,
       count(*) FILTER (WHERE data IS NOT NULL AND NOT isnan(data)) AS n_valued,
       coalesce(sum(CASE WHEN data IS NOT NULL AND NOT isnan(data) THEN CAST(round(data * 100) AS BIGINT) END), 0)::BIGINT AS total_cents
FROM records GROUP BY 1
