-- The product table, with tracking columns added, after a FULL load.
WITH batch AS (
    SELECT * FROM {{newest_parts}}
    WHERE EXISTS (FROM {{first_feeds}} WHERE feed = 'part' AND width = 9 AND keyed)
), stored AS (
    SELECT * FROM {{add_tracking_columns}}
), judged AS (
    SELECT t, b, b.p_partkey IS NOT NULL
        AND (t.p_name IS DISTINCT FROM b.p_name
            OR t.p_mfgr IS DISTINCT FROM b.p_mfgr
            OR t.p_brand IS DISTINCT FROM b.p_brand
            OR t.p_type IS DISTINCT FROM b.p_type
            OR t.p_size IS DISTINCT FROM b.p_size
            OR t.p_container IS DISTINCT FROM b.p_container
            OR t.p_retailprice IS DISTINCT FROM b.p_retailprice
            OR t.p_comment IS DISTINCT FROM b.p_comment) AS closes
    FROM stored t LEFT JOIN batch b ON t.p_partkey = b.p_partkey
)
SELECT t.* FROM judged WHERE closes IS NOT TRUE
UNION ALL
SELECT b.*, false, t.start_date, TIMESTAMP '1998-01-08'
FROM judged WHERE closes
UNION ALL
SELECT b.*, true, TIMESTAMP '1998-01-08', NULL
FROM batch b
WHERE NOT EXISTS (
    FROM stored t WHERE t.p_partkey = b.p_partkey)
