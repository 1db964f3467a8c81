-- Each active feed's last run, last success and failures since.
WITH runs AS (
    SELECT *, row_number() OVER newest_first AS age,
        count(*) FILTER (load_status = 'SUCCESS') OVER newest_first AS successes
    FROM load_log
    WHERE load_start_time IS NOT NULL
    WINDOW newest_first AS (
        PARTITION BY data_ingestion_id ORDER BY load_start_time DESC, data_ingestion_log_id DESC)
)
SELECT data_ingestion_id,
    max(load_start_time) FILTER (age = 1) AS last_run_at,
    max(load_status) FILTER (age = 1) AS last_status,
    max(load_start_time) FILTER (load_status = 'SUCCESS') AS last_success_at,
    max(destination_count) FILTER (load_status = 'SUCCESS' AND successes = 1)
        AS last_destination_count,
    count(*) FILTER (load_status = 'FAILED' AND successes = 0) AS failures_since
FROM feed_header LEFT JOIN runs USING (data_ingestion_id)
WHERE is_active
GROUP BY data_ingestion_id
