-- The good order records with their file.
SELECT file_path, * EXCLUDE (file_path, modified_at)
FROM {{delivered_orders}}
