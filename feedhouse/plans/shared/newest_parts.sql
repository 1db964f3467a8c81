-- The newest good record per key of the feed part.
SELECT * EXCLUDE (modified_at, file_path)
FROM {{delivered_parts}}
QUALIFY row_number() OVER (PARTITION BY p_partkey ORDER BY modified_at DESC, file_path DESC,
    p_name DESC, p_mfgr DESC, p_brand DESC, p_type DESC, p_size DESC, p_container DESC,
    p_retailprice DESC, p_comment DESC) = 1
