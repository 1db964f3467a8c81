-- Each order row with the latest customer row that was valid on the order date.
SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice,
    c_name, c_nationkey, c_mktsegment, c_acctbal,
    c.start_date AS customer_since, c_custkey IS NOT NULL AS version_found
FROM (SELECT *, row_number() OVER () AS order_row FROM raw_orders)
LEFT JOIN raw_customer c ON c_custkey = o_custkey AND o_orderdate IS NOT NULL
    AND coalesce(c.start_date <= o_orderdate, true) AND coalesce(c.end_date > o_orderdate, true)
QUALIFY row_number() OVER (PARTITION BY order_row ORDER BY c.start_date DESC, c_name DESC,
    c_address DESC, c_nationkey DESC, c_phone DESC, c_acctbal DESC, c_mktsegment DESC,
    c_comment DESC) = 1
