-- The bad records with the reason.
SELECT data_ingestion_id, file_path, record_no,
    CASE WHEN NOT well_shaped THEN 'shape' WHEN too_long THEN 'length' ELSE 'type' END AS reason,
    misfit_column AS column_name, record_text
FROM {{judged_records}}
WHERE bad
