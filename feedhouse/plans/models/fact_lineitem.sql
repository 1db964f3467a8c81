-- The lines shipped in 1995.
SELECT * EXCLUDE (current_flag, start_date, end_date)
FROM raw_lineitem
WHERE l_shipdate BETWEEN DATE '1995-01-01' AND DATE '1995-12-31'
