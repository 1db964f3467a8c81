-- The null and dangling values of each foreign key.
WITH checked(child_column, value, found) AS (
    SELECT 'n_regionkey', n_regionkey, n_regionkey IN (SELECT r_regionkey FROM raw_region)
    FROM raw_nation
    UNION ALL
    SELECT 'c_nationkey', c_nationkey, c_nationkey IN (SELECT n_nationkey FROM raw_nation)
    FROM raw_customer
    UNION ALL
    SELECT 's_nationkey', s_nationkey, s_nationkey IN (SELECT n_nationkey FROM raw_nation)
    FROM raw_supplier
    UNION ALL
    SELECT 'o_custkey', o_custkey, o_custkey IN (SELECT c_custkey FROM raw_customer)
    FROM raw_orders
    UNION ALL
    SELECT 'l_orderkey', l_orderkey, l_orderkey IN (SELECT o_orderkey FROM raw_orders)
    FROM raw_lineitem
    UNION ALL
    SELECT 'l_partkey', l_partkey, l_partkey IN (SELECT p_partkey FROM raw_part)
    FROM raw_lineitem
    UNION ALL
    SELECT 'l_suppkey', l_suppkey, l_suppkey IN (SELECT s_suppkey FROM raw_supplier)
    FROM raw_lineitem
    UNION ALL
    SELECT 'ps_partkey', ps_partkey, ps_partkey IN (SELECT p_partkey FROM raw_part)
    FROM raw_partsupp
    UNION ALL
    SELECT 'ps_suppkey', ps_suppkey, ps_suppkey IN (SELECT s_suppkey FROM raw_supplier)
    FROM raw_partsupp
)
SELECT c.child_column, count(checked.child_column) AS child_rows,
    count(checked.child_column) - count(value) AS null_rows,
    count(value) FILTER (found IS NOT TRUE) AS orphan_rows,
    count(DISTINCT value) FILTER (found IS NOT TRUE) AS orphan_keys
FROM unnest(['n_regionkey', 'c_nationkey', 's_nationkey', 'o_custkey', 'l_orderkey', 'l_partkey',
    'l_suppkey', 'ps_partkey', 'ps_suppkey']) AS c(child_column)
LEFT JOIN checked ON c.child_column = checked.child_column
GROUP BY ALL
