-- The order table after an INCREMENTAL load.
WITH batch AS (
    SELECT * FROM {{newest_orders}}
    WHERE EXISTS (FROM {{first_feeds}} WHERE feed = 'orders' AND width = 9 AND keyed)
), stored AS (
    SELECT * FROM raw_orders
), judged AS (
    SELECT t, b, b.o_orderkey IS NOT NULL
        AND t.current_flag AND (t.o_custkey IS DISTINCT FROM b.o_custkey
            OR t.o_orderstatus IS DISTINCT FROM b.o_orderstatus
            OR t.o_totalprice IS DISTINCT FROM b.o_totalprice
            OR t.o_orderdate IS DISTINCT FROM b.o_orderdate
            OR t.o_orderpriority IS DISTINCT FROM b.o_orderpriority
            OR t.o_clerk IS DISTINCT FROM b.o_clerk
            OR t.o_shippriority IS DISTINCT FROM b.o_shippriority
            OR t.o_comment IS DISTINCT FROM b.o_comment) AS closes
    FROM stored t LEFT JOIN batch b ON t.o_orderkey = b.o_orderkey
)
SELECT t.* FROM judged WHERE closes IS NOT TRUE
UNION ALL
SELECT b.*, false, t.start_date, TIMESTAMP '1998-01-08'
FROM judged WHERE closes
UNION ALL
SELECT b.*, true, TIMESTAMP '1998-01-08', NULL
FROM batch b
WHERE NOT EXISTS (
    FROM stored t WHERE t.o_orderkey = b.o_orderkey)
