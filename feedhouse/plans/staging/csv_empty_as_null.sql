-- The number of empty fields per line file and column.
SELECT file_path, column_name,
    count(*) FILTER (is_data AND well_shaped AND fields[field_no] IS NULL) AS null_fields
FROM {{split_records}}
JOIN {{mapped_columns}} USING (data_ingestion_id)
WHERE data_ingestion_id = (
        SELECT min(data_ingestion_id) FROM feed_header WHERE data_ingestion_name = 'lineitem')
    AND list_has_all(names, ['l_orderkey', 'l_partkey', 'l_suppkey', 'l_linenumber', 'l_quantity',
        'l_extendedprice', 'l_discount', 'l_tax', 'l_returnflag', 'l_linestatus', 'l_shipdate',
        'l_commitdate', 'l_receiptdate', 'l_shipinstruct', 'l_shipmode', 'l_comment'])
GROUP BY ALL
