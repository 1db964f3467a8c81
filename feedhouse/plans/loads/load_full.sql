-- The customer table after a FULL load.
WITH batch AS (
    SELECT * FROM {{newest_customers}}
    WHERE EXISTS (FROM {{first_feeds}} WHERE feed = 'customer' AND width = 8 AND keyed)
), stored AS (
    SELECT * FROM raw_customer
), judged AS (
    SELECT t, b, b.c_custkey IS NOT NULL
        AND (t.c_name IS DISTINCT FROM b.c_name
            OR t.c_address IS DISTINCT FROM b.c_address
            OR t.c_nationkey IS DISTINCT FROM b.c_nationkey
            OR t.c_phone IS DISTINCT FROM b.c_phone
            OR t.c_acctbal IS DISTINCT FROM b.c_acctbal
            OR t.c_mktsegment IS DISTINCT FROM b.c_mktsegment
            OR t.c_comment IS DISTINCT FROM b.c_comment) AS closes
    FROM stored t LEFT JOIN batch b ON t.c_custkey = b.c_custkey
)
SELECT t.* FROM judged WHERE closes IS NOT TRUE
UNION ALL
SELECT b.*, false, t.start_date, TIMESTAMP '1998-01-08'
FROM judged WHERE closes
UNION ALL
SELECT b.*, true, TIMESTAMP '1998-01-08', NULL
FROM batch b
WHERE NOT EXISTS (
    FROM stored t WHERE t.c_custkey = b.c_custkey)
