-- Each dataset's records by event time, 10,000 to a stream.
SELECT dataset_id, CAST(place // 10000 AS INTEGER) AS stream_index, count(*) AS n_rows,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM (SELECT dataset_id, event_ts, row_number() OVER (PARTITION BY dataset_id ORDER BY event_ts) - 1 AS place FROM records)
GROUP BY ALL
