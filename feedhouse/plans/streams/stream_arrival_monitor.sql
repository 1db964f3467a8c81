-- The files, good records and bad records per feed and ten-minute interval.
SELECT data_ingestion_id, time_bucket(INTERVAL 10 MINUTE, modified_at) AS window_start,
    count(DISTINCT file_path) AS files,
    count(*) FILTER (good) AS good_records, count(*) FILTER (bad) AS bad_records
FROM {{judged_records}}
GROUP BY ALL
