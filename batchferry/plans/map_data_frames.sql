-- data in thousandths, halves away from zero; ids exact.
SELECT rec_id, label,
       CASE WHEN data IS NULL OR isnan(data) THEN NULL ELSE CAST(round(data * 1000) AS BIGINT) END AS data_milli
FROM records
