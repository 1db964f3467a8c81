-- The order table.
SELECT * FROM raw_orders
