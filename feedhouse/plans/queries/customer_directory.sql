-- The contact details in every customer row.
SELECT c_custkey AS customer_key, c_name AS customer_name, c_address AS address, c_phone AS phone,
    current_flag AS is_current
FROM raw_customer
