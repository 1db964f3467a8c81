-- The newest good record per key of the feed supplier.
SELECT * EXCLUDE (modified_at, file_path)
FROM {{delivered_suppliers}}
QUALIFY row_number() OVER (PARTITION BY s_suppkey ORDER BY modified_at DESC, file_path DESC,
    s_name DESC, s_address DESC, s_nationkey DESC, s_phone DESC, s_acctbal DESC, s_comment DESC) = 1
