-- The good records of the feed supplier, typed, with their origin.
SELECT
    try_cast(fields[list_position(names, 's_suppkey')] AS DECIMAL(18,0))::BIGINT AS s_suppkey,
    fields[list_position(names, 's_name')] AS s_name,
    fields[list_position(names, 's_address')] AS s_address,
    try_cast(fields[list_position(names, 's_nationkey')] AS DECIMAL(18,0))::BIGINT AS s_nationkey,
    fields[list_position(names, 's_phone')] AS s_phone,
    try_cast(fields[list_position(names, 's_acctbal')] AS DECIMAL(12,2)) AS s_acctbal,
    fields[list_position(names, 's_comment')] AS s_comment,
    modified_at, file_path
FROM {{judged_records}}
WHERE good
    AND data_ingestion_id = (
        SELECT min(data_ingestion_id) FROM feed_header WHERE data_ingestion_name = 'supplier')
    AND list_has_all(names, ['s_suppkey', 's_name', 's_address', 's_nationkey', 's_phone',
        's_acctbal', 's_comment'])
