-- The well-shaped records of the feed supplier, as text.
SELECT file_path,
    fields[list_position(names, 's_suppkey')] AS s_suppkey,
    fields[list_position(names, 's_name')] AS s_name,
    fields[list_position(names, 's_address')] AS s_address,
    fields[list_position(names, 's_nationkey')] AS s_nationkey,
    fields[list_position(names, 's_phone')] AS s_phone,
    fields[list_position(names, 's_acctbal')] AS s_acctbal,
    fields[list_position(names, 's_comment')] AS s_comment
FROM {{split_records}}
WHERE is_data AND well_shaped
    AND data_ingestion_id = (
        SELECT min(data_ingestion_id) FROM feed_header WHERE data_ingestion_name = 'supplier')
    AND list_has_all(names, ['s_suppkey', 's_name', 's_address', 's_nationkey', 's_phone',
        's_acctbal', 's_comment'])
