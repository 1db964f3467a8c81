-- Each feed's first configuration fault, and what waits in its files.
SELECT data_ingestion_id,
    CASE WHEN f.stage_name IS NULL OR source_path IS NULL OR destination_path IS NULL
            THEN 'location'
        WHEN NOT known_format THEN 'format'
        WHEN NOT mapped THEN 'mapping'
        WHEN upper(load_type) NOT IN ('FULL', 'INCREMENTAL', 'BULK', 'APPEND') THEN 'load_type'
        WHEN upper(load_type) IS DISTINCT FROM 'APPEND' AND NOT keyed THEN 'keys' END AS problem,
    count(file_path) AS waiting_files, coalesce(sum(records), 0)::BIGINT AS waiting_records
FROM {{feed_settings}} f
LEFT JOIN {{stage_list_files}} USING (data_ingestion_id)
GROUP BY ALL
