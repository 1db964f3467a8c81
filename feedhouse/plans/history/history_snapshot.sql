-- The latest offer row per key that was valid on 1 July 1995.
SELECT * EXCLUDE (current_flag)
FROM raw_partsupp
WHERE ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL
    AND coalesce(start_date <= TIMESTAMP '1995-07-01', true)
    AND coalesce(end_date > TIMESTAMP '1995-07-01', true)
QUALIFY row_number() OVER (PARTITION BY ps_partkey, ps_suppkey ORDER BY start_date DESC,
    ps_availqty DESC, ps_supplycost DESC, ps_comment DESC) = 1
