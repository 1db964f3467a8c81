-- Each order row with its customer's latest row, nation and region.
SELECT o_orderkey, o_orderstatus, o_totalprice, o_orderdate, c_custkey, c_name, c_mktsegment,
    n_name AS nation_name, r_name AS region_name
FROM raw_orders
JOIN {{latest_customers}} ON o_custkey = c_custkey
JOIN {{dim_location}} ON c_nationkey = n_nationkey
