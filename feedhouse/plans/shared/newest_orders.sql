-- The newest good record per key of the feed orders.
SELECT * EXCLUDE (modified_at, file_path)
FROM {{delivered_orders}}
QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY modified_at DESC, file_path DESC,
    o_custkey DESC, o_orderstatus DESC, o_totalprice DESC, o_orderdate DESC, o_orderpriority DESC,
    o_clerk DESC, o_shippriority DESC, o_comment DESC) = 1
