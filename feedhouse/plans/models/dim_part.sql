-- Each product with every supplier's latest offer of more than 100.
SELECT raw_part.*, ps_suppkey, ps_availqty, ps_supplycost, ps_comment
FROM raw_part JOIN raw_partsupp ON p_partkey = ps_partkey
WHERE ps_availqty > 100
QUALIFY ps_suppkey IS NULL
    OR row_number() OVER (PARTITION BY ps_partkey, ps_suppkey ORDER BY start_date DESC,
        ps_availqty DESC, ps_supplycost DESC, ps_comment DESC) = 1
