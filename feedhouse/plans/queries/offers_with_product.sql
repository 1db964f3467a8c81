-- Each offer row with its product.
SELECT ps_partkey, ps_suppkey, ps_supplycost, p_name, p_retailprice
FROM raw_partsupp JOIN raw_part ON ps_partkey = p_partkey
