-- The well-shaped records of the feed part, as text.
SELECT file_path,
    fields[list_position(names, 'p_partkey')] AS p_partkey,
    fields[list_position(names, 'p_name')] AS p_name,
    fields[list_position(names, 'p_mfgr')] AS p_mfgr,
    fields[list_position(names, 'p_brand')] AS p_brand,
    fields[list_position(names, 'p_type')] AS p_type,
    fields[list_position(names, 'p_size')] AS p_size,
    fields[list_position(names, 'p_container')] AS p_container,
    fields[list_position(names, 'p_retailprice')] AS p_retailprice,
    fields[list_position(names, 'p_comment')] AS p_comment
FROM {{split_records}}
WHERE is_data AND well_shaped
    AND data_ingestion_id = (
        SELECT min(data_ingestion_id) FROM feed_header WHERE data_ingestion_name = 'part')
    AND list_has_all(names, ['p_partkey', 'p_name', 'p_mfgr', 'p_brand', 'p_type', 'p_size',
        'p_container', 'p_retailprice', 'p_comment'])
