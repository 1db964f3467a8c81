-- The order rows dated in 1992.
SELECT * EXCLUDE (current_flag, start_date, end_date)
FROM raw_orders
WHERE o_orderdate BETWEEN DATE '1992-01-01' AND DATE '1992-12-31'
