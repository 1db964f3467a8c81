-- The current offers of more than 100.
SELECT * EXCLUDE (current_flag, start_date, end_date)
FROM raw_partsupp
WHERE current_flag AND ps_availqty > 100
