-- The regional report by latest rows.
SELECT r_name AS region_name, n_name AS nation_name,
    count(DISTINCT c_name) AS total_customers, count(*) AS total_orders,
    sum(o_totalprice) AS total_revenue, sum(quantity) AS total_quantity,
    sum(price) AS total_extendedprice
FROM (
    SELECT l_orderkey, sum(l_quantity) AS quantity, sum(l_extendedprice) AS price
    FROM {{latest_lines}}
    GROUP BY l_orderkey
)
JOIN {{latest_orders}} ON l_orderkey = o_orderkey
JOIN {{latest_customers}} ON o_custkey = c_custkey
JOIN {{dim_location}} ON c_nationkey = n_nationkey
GROUP BY ALL
