-- How often the merge keys of the tracked tables repeat and conflict.
WITH per_key(table_name, keyed, n, variants) AS (
    SELECT 'raw_customer', c_custkey IS NOT NULL,
        count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (current_flag, start_date, end_date) FROM raw_customer) t
    GROUP BY c_custkey
    UNION ALL
    SELECT 'raw_supplier', s_suppkey IS NOT NULL,
        count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (current_flag, start_date, end_date) FROM raw_supplier) t
    GROUP BY s_suppkey
    UNION ALL
    SELECT 'raw_partsupp', ps_partkey IS NOT NULL AND ps_suppkey IS NOT NULL,
        count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (current_flag, start_date, end_date) FROM raw_partsupp) t
    GROUP BY ps_partkey, ps_suppkey
    UNION ALL
    SELECT 'raw_orders', o_orderkey IS NOT NULL,
        count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (current_flag, start_date, end_date) FROM raw_orders) t
    GROUP BY o_orderkey
    UNION ALL
    SELECT 'raw_lineitem', l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL,
        count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (current_flag, start_date, end_date) FROM raw_lineitem) t
    GROUP BY l_orderkey, l_linenumber
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (NOT keyed), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (keyed) AS distinct_keys, count(*) FILTER (keyed AND n > 1) AS repeated_keys,
    count(*) FILTER (keyed AND variants > 1) AS conflicting_keys,
    coalesce(max(n) FILTER (keyed), 0) AS most_rows_per_key
FROM unnest(['raw_customer', 'raw_supplier', 'raw_partsupp', 'raw_orders', 'raw_lineitem'])
    AS tracked(table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
