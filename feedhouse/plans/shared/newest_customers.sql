-- The newest good record per key of the feed customer.
SELECT * EXCLUDE (modified_at, file_path)
FROM {{delivered_customers}}
QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY modified_at DESC, file_path DESC,
    c_name DESC, c_address DESC, c_nationkey DESC, c_phone DESC, c_acctbal DESC, c_mktsegment DESC,
    c_comment DESC) = 1
