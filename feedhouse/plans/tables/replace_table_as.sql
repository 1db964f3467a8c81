-- Each supplier's latest row.
SELECT * EXCLUDE (current_flag, start_date, end_date)
FROM raw_supplier
WHERE s_suppkey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s_suppkey ORDER BY start_date DESC, s_name DESC,
    s_address DESC, s_nationkey DESC, s_phone DESC, s_acctbal DESC, s_comment DESC) = 1
