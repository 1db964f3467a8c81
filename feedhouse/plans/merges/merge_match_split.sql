-- Each offer key with its rows in the files and in the table.
SELECT coalesce(s.ps_partkey, t.ps_partkey) AS ps_partkey,
    coalesce(s.ps_suppkey, t.ps_suppkey) AS ps_suppkey,
    coalesce(s.n, 0) AS staged_records,
    coalesce(t.n, 0) AS stored_rows,
    CASE WHEN coalesce(s.ps_partkey, t.ps_partkey) IS NULL
            OR coalesce(s.ps_suppkey, t.ps_suppkey) IS NULL THEN 'null_key'
        WHEN t.n IS NULL THEN 'new' WHEN s.n IS NULL THEN 'absent' ELSE 'matched' END AS outcome
FROM (SELECT ps_partkey, ps_suppkey, count(*) AS n FROM {{delivered_offers}} GROUP BY ALL) s
FULL JOIN (SELECT ps_partkey, ps_suppkey, count(*) AS n FROM raw_partsupp GROUP BY ALL) t
    ON s.ps_partkey IS NOT DISTINCT FROM t.ps_partkey
    AND s.ps_suppkey IS NOT DISTINCT FROM t.ps_suppkey
