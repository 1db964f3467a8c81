-- The good records of the feed lineitem, typed, with their origin.
SELECT
    try_cast(fields[list_position(names, 'l_orderkey')] AS DECIMAL(18,0))::BIGINT AS l_orderkey,
    try_cast(fields[list_position(names, 'l_partkey')] AS DECIMAL(18,0))::BIGINT AS l_partkey,
    try_cast(fields[list_position(names, 'l_suppkey')] AS DECIMAL(18,0))::BIGINT AS l_suppkey,
    try_cast(fields[list_position(names, 'l_linenumber')] AS DECIMAL(18,0))::BIGINT AS l_linenumber,
    try_cast(fields[list_position(names, 'l_quantity')] AS DECIMAL(12,2)) AS l_quantity,
    try_cast(fields[list_position(names, 'l_extendedprice')] AS DECIMAL(12,2)) AS l_extendedprice,
    try_cast(fields[list_position(names, 'l_discount')] AS DECIMAL(12,2)) AS l_discount,
    try_cast(fields[list_position(names, 'l_tax')] AS DECIMAL(12,2)) AS l_tax,
    fields[list_position(names, 'l_returnflag')] AS l_returnflag,
    fields[list_position(names, 'l_linestatus')] AS l_linestatus,
    try_cast(fields[list_position(names, 'l_shipdate')] AS DATE) AS l_shipdate,
    try_cast(fields[list_position(names, 'l_commitdate')] AS DATE) AS l_commitdate,
    try_cast(fields[list_position(names, 'l_receiptdate')] AS DATE) AS l_receiptdate,
    fields[list_position(names, 'l_shipinstruct')] AS l_shipinstruct,
    fields[list_position(names, 'l_shipmode')] AS l_shipmode,
    fields[list_position(names, 'l_comment')] AS l_comment,
    modified_at, file_path
FROM {{judged_records}}
WHERE good
    AND data_ingestion_id = (
        SELECT min(data_ingestion_id) FROM feed_header WHERE data_ingestion_name = 'lineitem')
    AND list_has_all(names, ['l_orderkey', 'l_partkey', 'l_suppkey', 'l_linenumber', 'l_quantity',
        'l_extendedprice', 'l_discount', 'l_tax', 'l_returnflag', 'l_linestatus', 'l_shipdate',
        'l_commitdate', 'l_receiptdate', 'l_shipinstruct', 'l_shipmode', 'l_comment'])
