-- Samples whose vector cannot be fed as a 64-wide float tensor, with the first reason that applies.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples), r AS (
    SELECT sample_id,
           CASE WHEN features IS NULL THEN 'null_vector'
                WHEN len(features) <> 64 THEN 'wrong_length'
                WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_element'
                WHEN list_bool_or(list_transform(features, lambda x: isnan(x))) THEN 'nan_value' END AS reason,
           CAST(len(features) AS INTEGER) AS length
    FROM s
)
SELECT * FROM r WHERE reason IS NOT NULL
