-- The keys without exactly one current row, or with contradicting rows.
SELECT table_name, key_value, count(*) AS stored_rows,
    count(*) FILTER (current_flag) AS current_rows,
    count(*) FILTER (current_flag IS NULL OR (current_flag AND end_date IS NOT NULL)
        OR (NOT current_flag AND end_date IS NULL) OR end_date < start_date) AS contradicting_rows
FROM (
    SELECT 'raw_customer', c_custkey, current_flag, start_date, end_date FROM raw_customer
    UNION ALL
    SELECT 'raw_supplier', s_suppkey, current_flag, start_date, end_date FROM raw_supplier
    UNION ALL
    SELECT 'raw_orders', o_orderkey, current_flag, start_date, end_date FROM raw_orders
) t(table_name, key_value, current_flag, start_date, end_date)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING current_rows <> 1 OR contradicting_rows > 0
