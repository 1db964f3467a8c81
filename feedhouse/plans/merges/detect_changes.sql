-- Each stored order value that differs from the newest delivered one.
SELECT *
FROM (
    SELECT o_orderkey, current_flag, start_date,
        unnest(['o_custkey', 'o_orderstatus', 'o_totalprice', 'o_orderdate', 'o_orderpriority',
            'o_clerk', 'o_shippriority', 'o_comment']) AS column_name,
        unnest([t.o_custkey::VARCHAR, t.o_orderstatus::VARCHAR, t.o_totalprice::VARCHAR,
            t.o_orderdate::VARCHAR, t.o_orderpriority::VARCHAR, t.o_clerk::VARCHAR,
            t.o_shippriority::VARCHAR, t.o_comment::VARCHAR]) AS old_value,
        unnest([b.o_custkey::VARCHAR, b.o_orderstatus::VARCHAR, b.o_totalprice::VARCHAR,
            b.o_orderdate::VARCHAR, b.o_orderpriority::VARCHAR, b.o_clerk::VARCHAR,
            b.o_shippriority::VARCHAR, b.o_comment::VARCHAR]) AS new_value
    FROM raw_orders t JOIN {{newest_orders}} b USING (o_orderkey)
)
WHERE old_value IS DISTINCT FROM new_value
