-- The newest delivered offer per key, and the number of records with that key.
SELECT * EXCLUDE (modified_at, file_path),
    count(*) OVER (PARTITION BY ps_partkey, ps_suppkey) AS staged_records
FROM {{delivered_offers}}
QUALIFY row_number() OVER (PARTITION BY ps_partkey, ps_suppkey ORDER BY modified_at DESC,
    file_path DESC, ps_availqty DESC, ps_supplycost DESC, ps_comment DESC) = 1
