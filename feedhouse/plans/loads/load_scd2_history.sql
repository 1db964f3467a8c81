-- The supplier table after a load that keeps history.
WITH batch AS (
    SELECT * FROM {{newest_suppliers}}
    WHERE EXISTS (FROM {{first_feeds}} WHERE feed = 'supplier' AND width = 7 AND keyed)
), stored AS (
    SELECT * FROM raw_supplier
), judged AS (
    SELECT t, b, b.s_suppkey IS NOT NULL
        AND t.current_flag AND (t.s_name IS DISTINCT FROM b.s_name
            OR t.s_address IS DISTINCT FROM b.s_address
            OR t.s_nationkey IS DISTINCT FROM b.s_nationkey
            OR t.s_phone IS DISTINCT FROM b.s_phone
            OR t.s_acctbal IS DISTINCT FROM b.s_acctbal
            OR t.s_comment IS DISTINCT FROM b.s_comment) AS closes
    FROM stored t LEFT JOIN batch b ON t.s_suppkey = b.s_suppkey
)
SELECT t.* FROM judged WHERE closes IS NOT TRUE
UNION ALL
SELECT t.* EXCLUDE (current_flag, start_date, end_date), false, t.start_date, TIMESTAMP '1998-01-08'
FROM judged WHERE closes
UNION ALL
SELECT b.*, true, TIMESTAMP '1998-01-08', NULL
FROM batch b
WHERE NOT EXISTS (
    FROM stored t WHERE t.s_suppkey = b.s_suppkey AND t.current_flag
        AND NOT (t.s_name IS DISTINCT FROM b.s_name
            OR t.s_address IS DISTINCT FROM b.s_address
            OR t.s_nationkey IS DISTINCT FROM b.s_nationkey
            OR t.s_phone IS DISTINCT FROM b.s_phone
            OR t.s_acctbal IS DISTINCT FROM b.s_acctbal
            OR t.s_comment IS DISTINCT FROM b.s_comment))
