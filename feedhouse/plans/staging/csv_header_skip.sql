-- The number of well-shaped data records in each order file.
SELECT file_path, count(*) FILTER (is_data AND well_shaped) AS records
FROM {{split_records}}
WHERE data_ingestion_id = (
        SELECT min(data_ingestion_id) FROM feed_header WHERE data_ingestion_name = 'orders')
    AND list_has_all(names, ['o_orderkey', 'o_custkey', 'o_orderstatus', 'o_totalprice',
        'o_orderdate', 'o_orderpriority', 'o_clerk', 'o_shippriority', 'o_comment'])
GROUP BY file_path
