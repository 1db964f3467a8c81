-- The well-shaped records of the feed customer, as text.
SELECT file_path,
    fields[list_position(names, 'c_custkey')] AS c_custkey,
    fields[list_position(names, 'c_name')] AS c_name,
    fields[list_position(names, 'c_address')] AS c_address,
    fields[list_position(names, 'c_nationkey')] AS c_nationkey,
    fields[list_position(names, 'c_phone')] AS c_phone,
    fields[list_position(names, 'c_acctbal')] AS c_acctbal,
    fields[list_position(names, 'c_mktsegment')] AS c_mktsegment,
    fields[list_position(names, 'c_comment')] AS c_comment
FROM {{split_records}}
WHERE is_data AND well_shaped
    AND data_ingestion_id = (
        SELECT min(data_ingestion_id) FROM feed_header WHERE data_ingestion_name = 'customer')
    AND list_has_all(names, ['c_custkey', 'c_name', 'c_address', 'c_nationkey', 'c_phone',
        'c_acctbal', 'c_mktsegment', 'c_comment'])
