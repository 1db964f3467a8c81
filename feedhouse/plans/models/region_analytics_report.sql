-- The regional report.
SELECT region_name, nation_name,
    count(DISTINCT customer_name) AS total_customers, count(DISTINCT o_orderkey) AS total_orders,
    sum(o_totalprice) AS total_revenue, sum(total_quantity) AS total_quantity,
    sum(total_extendedprice) AS total_extendedprice
FROM {{region_analytics_base}}
GROUP BY ALL
