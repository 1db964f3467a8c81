-- Every linked combination of a line, order, customer, nation and region row, and when its last
-- part was loaded.
SELECT n_regionkey AS r_regionkey, r_name AS region_name, r_comment AS region_comment,
    n_nationkey, n_name AS nation_name, c_custkey, c_name AS customer_name,
    o_orderkey, o_orderdate, o_totalprice, l_quantity, l_extendedprice,
    greatest(l.start_date, o.start_date, c.start_date) AS loaded
FROM raw_lineitem l
JOIN raw_orders o ON l_orderkey = o_orderkey
JOIN raw_customer c ON o_custkey = c_custkey
JOIN {{dim_location}} ON c_nationkey = n_nationkey
