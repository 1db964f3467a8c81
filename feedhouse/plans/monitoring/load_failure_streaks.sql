-- Each feed's failed loads, grouped with the success that follows them.
SELECT data_ingestion_id,
    first(data_ingestion_log_id ORDER BY load_start_time, data_ingestion_log_id) AS first_log_id,
    min(load_start_time) AS first_failed_at,
    max(load_start_time) FILTER (load_status = 'FAILED') AS last_failed_at,
    count(*) FILTER (load_status = 'FAILED') AS failures,
    max(load_start_time) FILTER (load_status = 'SUCCESS') AS recovered_at
FROM (
    SELECT *, count(*) FILTER (load_status = 'SUCCESS') OVER (
        PARTITION BY data_ingestion_id ORDER BY load_start_time DESC, data_ingestion_log_id DESC
    ) AS successes_to_come
    FROM load_log
    WHERE data_ingestion_id IS NOT NULL AND load_start_time IS NOT NULL
        AND load_status IN ('SUCCESS', 'FAILED')
)
GROUP BY data_ingestion_id, successes_to_come
HAVING failures > 0
