-- The loads after which their table shrank or grew too much.
SELECT *, if(destination_count < previous_count, 'shrank', 'excess') AS problem
FROM (
    SELECT data_ingestion_log_id, upper(destination) AS destination, source_count,
        lag(destination_count) OVER (
            PARTITION BY upper(destination) ORDER BY load_start_time, data_ingestion_log_id
        ) AS previous_count,
        destination_count
    FROM load_log
    WHERE load_status = 'SUCCESS' AND destination IS NOT NULL AND load_start_time IS NOT NULL
        AND source_count IS NOT NULL AND destination_count IS NOT NULL
)
WHERE destination_count < previous_count OR destination_count - previous_count > source_count
