-- The latest row per key of raw_orders.
SELECT * EXCLUDE (current_flag, start_date, end_date)
FROM raw_orders
WHERE o_orderkey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY start_date DESC, o_custkey DESC,
    o_orderstatus DESC, o_totalprice DESC, o_orderdate DESC, o_orderpriority DESC, o_clerk DESC,
    o_shippriority DESC, o_comment DESC) = 1
