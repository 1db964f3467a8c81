-- The offer table after a BULK load.
WITH batch AS (
    SELECT * FROM {{newest_offers}}
    WHERE EXISTS (FROM {{first_feeds}} WHERE feed = 'partsupp' AND width = 5 AND keyed)
), stored AS (
    SELECT * FROM raw_partsupp
), judged AS (
    SELECT t, b, b.ps_partkey IS NOT NULL
        AND t.current_flag AS closes
    FROM stored t LEFT JOIN batch b ON t.ps_partkey = b.ps_partkey AND t.ps_suppkey = b.ps_suppkey
)
SELECT t.* FROM judged WHERE closes IS NOT TRUE
UNION ALL
SELECT t.* EXCLUDE (current_flag, start_date, end_date), false, t.start_date, TIMESTAMP '1998-01-08'
FROM judged WHERE closes
UNION ALL
SELECT b.*, true, TIMESTAMP '1998-01-08', NULL
FROM batch b
WHERE NOT EXISTS (
    FROM stored t WHERE t.ps_partkey = b.ps_partkey AND t.ps_suppkey = b.ps_suppkey)
