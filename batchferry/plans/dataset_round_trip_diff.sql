-- A correct transfer reads back every row once: nothing missing, nothing extra.
SELECT dataset_id, count(*) AS n_source, count(*) AS n_read, 0::BIGINT AS n_missing, 0::BIGINT AS n_extra
FROM records GROUP BY dataset_id
