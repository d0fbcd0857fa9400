WITH versions AS (
    SELECT *
    FROM records
    QUALIFY row_number() OVER (
        PARTITION BY rec_id, ingest_ts
        ORDER BY event_ts DESC NULLS LAST, data DESC NULLS LAST, label DESC NULLS LAST, part_no DESC NULLS LAST,
            dataset_id DESC NULLS LAST, tag DESC NULLS LAST, body DESC NULLS LAST
    ) = 1
),
history AS (
    SELECT *, lead(ingest_ts) OVER (PARTITION BY rec_id ORDER BY ingest_ts) AS valid_to
    FROM versions
)
SELECT sample_id, count(rec_id) AS n_records, avg(data) FILTER (WHERE NOT isnan(data)) AS mean_data
FROM (SELECT DISTINCT sample_id, dataset_id, captured_at FROM samples) AS s
LEFT JOIN history AS h
    ON h.dataset_id = s.dataset_id
    AND h.ingest_ts <= s.captured_at
    AND (h.valid_to IS NULL OR h.valid_to > s.captured_at)
    AND h.event_ts > s.captured_at - INTERVAL 24 HOURS
    AND h.event_ts <= s.captured_at
GROUP BY sample_id
