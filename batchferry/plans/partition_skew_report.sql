-- How unevenly each dataset's rows spread over its source partitions.
WITH p AS (SELECT dataset_id, part_no, count(*) AS c FROM records GROUP BY 1, 2)
SELECT dataset_id, count(*) AS n_partitions, max(c) AS max_rows, sum(c) / count(*) AS mean_rows,
       max(c) / (sum(c) / count(*)) AS skew
FROM p GROUP BY dataset_id
