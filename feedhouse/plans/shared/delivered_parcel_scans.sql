-- The good records of the feed parcel_scans, typed, with their origin.
SELECT
    try_cast(fields[list_position(names, 'parcel_id')] AS DECIMAL(38,0)) AS parcel_id,
    try_cast(fields[list_position(names, 'order_key')] AS DECIMAL(38,0)) AS order_key,
    fields[list_position(names, 'depot')] AS depot,
    try_cast(fields[list_position(names, 'scanned_at')][:26] AS TIMESTAMP) AS scanned_at,
    try_cast(fields[list_position(names, 'weight_kg')] AS DECIMAL(12,2)) AS weight_kg,
    try_cast(fields[list_position(names, 'delivered')] AS BOOLEAN) AS delivered,
    try_cast(fields[list_position(names, 'due_date')] AS DATE) AS due_date,
    fields[list_position(names, 'remark')] AS remark,
    modified_at, file_path
FROM {{judged_records}}
WHERE good
    AND data_ingestion_id = (
        SELECT min(data_ingestion_id) FROM feed_header WHERE data_ingestion_name = 'parcel_scans')
    AND list_has_all(names, ['parcel_id', 'order_key', 'depot', 'scanned_at', 'weight_kg',
        'delivered', 'due_date', 'remark'])
