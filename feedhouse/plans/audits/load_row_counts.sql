-- The good and bad records per feed and file.
SELECT data_ingestion_id, file_path, count(*) FILTER (is_data) AS data_records,
    count(*) FILTER (good) AS good_records, count(*) FILTER (bad) AS bad_records,
    min(record_no) FILTER (bad) AS first_bad_record_no,
    (sum(good_records) OVER (PARTITION BY data_ingestion_id))::BIGINT AS feed_good_records
FROM {{judged_records}}
GROUP BY data_ingestion_id, file_path
