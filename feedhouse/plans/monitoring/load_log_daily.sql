-- The loads per feed and day.
SELECT data_ingestion_id, load_start_time::DATE AS load_day, count(*) AS loads,
    count(*) FILTER (load_status = 'SUCCESS') AS succeeded,
    count(*) FILTER (load_status = 'FAILED') AS failed,
    coalesce(sum(source_count) FILTER (load_status = 'SUCCESS'), 0)::BIGINT AS rows_loaded,
    max(epoch_us(load_end_time) - epoch_us(load_start_time))
        FILTER (load_end_time >= load_start_time) / 1e6 AS longest_seconds
FROM load_log
GROUP BY ALL
