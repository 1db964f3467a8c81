-- The latest row per key of raw_lineitem.
SELECT * EXCLUDE (current_flag, start_date, end_date)
FROM raw_lineitem
WHERE l_orderkey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY start_date DESC,
    l_partkey DESC, l_suppkey DESC, l_quantity DESC, l_extendedprice DESC, l_discount DESC,
    l_tax DESC, l_returnflag DESC, l_linestatus DESC, l_shipdate DESC, l_commitdate DESC,
    l_receiptdate DESC, l_shipinstruct DESC, l_shipmode DESC, l_comment DESC) = 1
