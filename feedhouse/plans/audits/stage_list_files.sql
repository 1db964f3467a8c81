-- Each staged file with its size, once per feed that reads it.
SELECT f.stage_name, file_path, data_ingestion_id, modified_at, records, text_bytes
FROM (
    SELECT stage_name, file_path, max(modified_at) AS modified_at, count(*) AS records,
        sum(strlen(record_text) + 1)::BIGINT AS text_bytes
    FROM stage_records
    GROUP BY ALL
) f
LEFT JOIN feed_header h ON f.stage_name = h.stage_name AND starts_with(file_path, source_path)
