-- The 1992 totals of every customer, by latest rows.
SELECT c_custkey, c_name, c_mktsegment,
    count(o_orderkey) AS customer_total_orders, sum(o_totalprice) AS customer_total_price
FROM {{latest_customers}}
LEFT JOIN {{latest_orders}}
    ON c_custkey = o_custkey AND o_orderdate BETWEEN DATE '1992-01-01' AND DATE '1992-12-31'
GROUP BY ALL
