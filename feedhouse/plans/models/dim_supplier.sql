-- Each supplier's latest row in nation 5, and every keyless such row.
SELECT * EXCLUDE (current_flag, start_date, end_date)
FROM raw_supplier
WHERE s_nationkey = 5
QUALIFY s_suppkey IS NULL
    OR row_number() OVER (PARTITION BY s_suppkey ORDER BY start_date DESC, s_name DESC,
        s_address DESC, s_nationkey DESC, s_phone DESC, s_acctbal DESC, s_comment DESC) = 1
