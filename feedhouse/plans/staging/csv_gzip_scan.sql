-- The fields of every well-shaped data record of the feeds with a gzip format.
SELECT *
FROM {{csv_scan_all_formats}}
WHERE data_ingestion_id IN (
    SELECT data_ingestion_id FROM feed_header WHERE file_format_name ILIKE '%gzip%')
