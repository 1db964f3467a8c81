-- The customer table with a current row added for each key that had none.
SELECT * FROM raw_customer
UNION ALL
SELECT * EXCLUDE (current_flag, start_date, end_date),
    true, coalesce(end_date, TIMESTAMP '1998-01-08'), NULL
FROM raw_customer
WHERE c_custkey IS NOT NULL
QUALIFY bool_or(current_flag) OVER (PARTITION BY c_custkey) IS NOT TRUE
    AND row_number() OVER (PARTITION BY c_custkey ORDER BY start_date DESC, c_name DESC,
        c_address DESC, c_nationkey DESC, c_phone DESC, c_acctbal DESC, c_mktsegment DESC,
        c_comment DESC) = 1
