-- The good records of the feed partsupp, typed, with their origin.
SELECT
    try_cast(fields[list_position(names, 'ps_partkey')] AS DECIMAL(18,0))::BIGINT AS ps_partkey,
    try_cast(fields[list_position(names, 'ps_suppkey')] AS DECIMAL(18,0))::BIGINT AS ps_suppkey,
    try_cast(fields[list_position(names, 'ps_availqty')] AS DECIMAL(18,0))::BIGINT AS ps_availqty,
    try_cast(fields[list_position(names, 'ps_supplycost')] AS DECIMAL(12,2)) AS ps_supplycost,
    fields[list_position(names, 'ps_comment')] AS ps_comment,
    modified_at, file_path
FROM {{judged_records}}
WHERE good
    AND data_ingestion_id = (
        SELECT min(data_ingestion_id) FROM feed_header WHERE data_ingestion_name = 'partsupp')
    AND list_has_all(names, ['ps_partkey', 'ps_suppkey', 'ps_availqty', 'ps_supplycost',
        'ps_comment'])
