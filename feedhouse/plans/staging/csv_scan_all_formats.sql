-- The fields of every well-shaped data record.
SELECT data_ingestion_id, file_path, fields
FROM {{split_records}}
WHERE is_data AND well_shaped
