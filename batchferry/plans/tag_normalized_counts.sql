-- Rows per folded tag (NFC, white space stripped, lower case) and the raw spellings folded into it.
WITH t AS (
    SELECT tag, nullif(lower(regexp_replace(nfc_normalize(tag),
        '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
        '', 'g')), '') AS norm_tag
    FROM records
)
SELECT norm_tag, count(*) AS n_rows, count(DISTINCT tag) AS n_spellings FROM t GROUP BY norm_tag
