-- Registered names that collide after folding Unicode form, blanks, case and one trailing '/'.
WITH n AS (
    SELECT dataset_id,
           regexp_replace(lower(regexp_replace(nfc_normalize(descriptor),
               '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
               '', 'g')), '/$', '') AS norm
    FROM datasets
)
SELECT norm, count(*) AS n_datasets, list(dataset_id ORDER BY dataset_id) AS dataset_ids
FROM n GROUP BY norm HAVING count(*) >= 2
