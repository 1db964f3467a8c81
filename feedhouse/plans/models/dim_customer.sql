-- Each customer's latest row with a known nation, and every keyless such row.
SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment,
    n_name, n_regionkey, n_comment
FROM raw_customer JOIN raw_nation ON c_nationkey = n_nationkey
QUALIFY c_custkey IS NULL
    OR row_number() OVER (PARTITION BY c_custkey ORDER BY start_date DESC, c_name DESC,
        c_address DESC, c_nationkey DESC, c_phone DESC, c_acctbal DESC, c_mktsegment DESC,
        c_comment DESC) = 1
