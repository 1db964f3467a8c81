-- The newest good record per key of the feed partsupp.
SELECT * EXCLUDE (modified_at, file_path)
FROM {{delivered_offers}}
QUALIFY row_number() OVER (PARTITION BY ps_partkey, ps_suppkey ORDER BY modified_at DESC,
    file_path DESC, ps_availqty DESC, ps_supplycost DESC, ps_comment DESC) = 1
