-- The good records of the feed customer, typed, with their origin.
SELECT
    try_cast(fields[list_position(names, 'c_custkey')] AS DECIMAL(18,0))::BIGINT AS c_custkey,
    fields[list_position(names, 'c_name')] AS c_name,
    fields[list_position(names, 'c_address')] AS c_address,
    try_cast(fields[list_position(names, 'c_nationkey')] AS DECIMAL(18,0))::BIGINT AS c_nationkey,
    fields[list_position(names, 'c_phone')] AS c_phone,
    try_cast(fields[list_position(names, 'c_acctbal')] AS DECIMAL(12,2)) AS c_acctbal,
    fields[list_position(names, 'c_mktsegment')] AS c_mktsegment,
    fields[list_position(names, 'c_comment')] AS c_comment,
    modified_at, file_path
FROM {{judged_records}}
WHERE good
    AND data_ingestion_id = (
        SELECT min(data_ingestion_id) FROM feed_header WHERE data_ingestion_name = 'customer')
    AND list_has_all(names, ['c_custkey', 'c_name', 'c_address', 'c_nationkey', 'c_phone',
        'c_acctbal', 'c_mktsegment', 'c_comment'])
