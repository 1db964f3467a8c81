-- The latest row per key of raw_customer.
SELECT * EXCLUDE (current_flag, start_date, end_date)
FROM raw_customer
WHERE c_custkey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY start_date DESC, c_name DESC,
    c_address DESC, c_nationkey DESC, c_phone DESC, c_acctbal DESC, c_mktsegment DESC,
    c_comment DESC) = 1
