-- The totals per customer and year, by latest rows.
SELECT year(o_orderdate)::INTEGER AS order_year, c_custkey, c_name,
    count(*) AS customer_total_orders, sum(o_totalprice) AS customer_total_price
FROM {{latest_customers}} JOIN {{latest_orders}} ON c_custkey = o_custkey
WHERE o_orderdate IS NOT NULL
GROUP BY ALL
