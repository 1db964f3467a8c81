-- The product table after a type 1 merge.
WITH batch AS {{newest_parts}}
SELECT * FROM raw_part ANTI JOIN batch USING (p_partkey)
UNION ALL
SELECT * FROM batch
