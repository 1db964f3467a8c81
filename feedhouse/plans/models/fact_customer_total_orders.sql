-- The 1992 totals over all pairs of a customer row and one of its order rows.
SELECT c.* EXCLUDE (current_flag, start_date, end_date),
    count(o_orderkey) AS customer_total_orders, sum(o_totalprice) AS customer_total_price
FROM raw_customer c JOIN raw_orders ON c_custkey = o_custkey
WHERE o_orderdate BETWEEN DATE '1992-01-01' AND DATE '1992-12-31'
GROUP BY ALL
