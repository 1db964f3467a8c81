-- The good records of the feed part, typed, with their origin.
SELECT
    try_cast(fields[list_position(names, 'p_partkey')] AS DECIMAL(18,0))::BIGINT AS p_partkey,
    fields[list_position(names, 'p_name')] AS p_name,
    fields[list_position(names, 'p_mfgr')] AS p_mfgr,
    fields[list_position(names, 'p_brand')] AS p_brand,
    fields[list_position(names, 'p_type')] AS p_type,
    try_cast(fields[list_position(names, 'p_size')] AS DECIMAL(18,0))::BIGINT AS p_size,
    fields[list_position(names, 'p_container')] AS p_container,
    try_cast(fields[list_position(names, 'p_retailprice')] AS DECIMAL(12,2)) AS p_retailprice,
    fields[list_position(names, 'p_comment')] AS p_comment,
    modified_at, file_path
FROM {{judged_records}}
WHERE good
    AND data_ingestion_id = (
        SELECT min(data_ingestion_id) FROM feed_header WHERE data_ingestion_name = 'part')
    AND list_has_all(names, ['p_partkey', 'p_name', 'p_mfgr', 'p_brand', 'p_type', 'p_size',
        'p_container', 'p_retailprice', 'p_comment'])
