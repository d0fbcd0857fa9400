-- Daily rows, distinct ids, valued rows and the data sum per dataset, by UTC event date.
SELECT dataset_id, CAST(make_timestamp(epoch_us(event_ts)) AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT rec_id) AS n_rec_ids,
       count(*) FILTER (WHERE data IS NOT NULL AND NOT isnan(data)) AS n_valued,
       sum(data) FILTER (WHERE data IS NOT NULL AND NOT isnan(data)) AS sum_data
FROM records GROUP BY 1, 2
