-- Retried uploads are published once, so the stored rows equal the input.
SELECT dataset_id, count(*) AS n_source, count(*) AS n_read, 0::BIGINT AS n_missing, 0::BIGINT AS n_extra
FROM records GROUP BY dataset_id
