-- The current offer rows.
SELECT * FROM raw_partsupp WHERE current_flag
