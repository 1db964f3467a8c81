-- The newest delivered row of each offer key, with its origin.
SELECT *
FROM {{delivered_offers}}
WHERE ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ps_partkey, ps_suppkey ORDER BY modified_at DESC,
    file_path DESC, ps_availqty DESC, ps_supplycost DESC, ps_comment DESC) = 1
