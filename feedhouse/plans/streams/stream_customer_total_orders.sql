-- The 1992 totals of the customers that have orders in it, by latest rows.
SELECT c_custkey, customer_total_orders, customer_total_price
FROM {{customer_totals_left_join}}
WHERE customer_total_orders > 0
