-- The distinct customers and orders per order status and priority.
SELECT o_orderstatus, o_orderpriority, count(DISTINCT o_custkey) AS total_customers,
    count(DISTINCT o_orderkey) AS total_orders, sum(o_totalprice) AS total_price
FROM raw_orders
GROUP BY ALL
