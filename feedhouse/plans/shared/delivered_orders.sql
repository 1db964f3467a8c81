-- The good records of the feed orders, typed, with their origin.
SELECT
    try_cast(fields[list_position(names, 'o_orderkey')] AS DECIMAL(18,0))::BIGINT AS o_orderkey,
    try_cast(fields[list_position(names, 'o_custkey')] AS DECIMAL(18,0))::BIGINT AS o_custkey,
    fields[list_position(names, 'o_orderstatus')] AS o_orderstatus,
    try_cast(fields[list_position(names, 'o_totalprice')] AS DECIMAL(12,2)) AS o_totalprice,
    try_cast(fields[list_position(names, 'o_orderdate')] AS DATE) AS o_orderdate,
    fields[list_position(names, 'o_orderpriority')] AS o_orderpriority,
    fields[list_position(names, 'o_clerk')] AS o_clerk,
    try_cast(fields[list_position(names,
        'o_shippriority')] AS DECIMAL(18,0))::BIGINT AS o_shippriority,
    fields[list_position(names, 'o_comment')] AS o_comment,
    modified_at, file_path
FROM {{judged_records}}
WHERE good
    AND data_ingestion_id = (
        SELECT min(data_ingestion_id) FROM feed_header WHERE data_ingestion_name = 'orders')
    AND list_has_all(names, ['o_orderkey', 'o_custkey', 'o_orderstatus', 'o_totalprice',
        'o_orderdate', 'o_orderpriority', 'o_clerk', 'o_shippriority', 'o_comment'])
