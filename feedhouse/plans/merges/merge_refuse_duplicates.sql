-- The orders after three merges, of which the second counts only if the later rows repeat no key.
WITH later AS (
    SELECT * EXCLUDE (current_flag, start_date, end_date),
        o_orderkey IS NOT NULL AND count(*) OVER (PARTITION BY o_orderkey) > 1 AS repeated
    FROM raw_orders WHERE start_date >= TIMESTAMP '1995-07-01'
), earlier AS (
    SELECT * EXCLUDE (current_flag, start_date, end_date)
    FROM raw_orders
    WHERE o_orderkey IS NOT NULL AND (start_date IS NULL OR start_date < TIMESTAMP '1995-07-01')
    QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY start_date DESC, o_custkey DESC,
        o_orderstatus DESC, o_totalprice DESC, o_orderdate DESC, o_orderpriority DESC, o_clerk DESC,
        o_shippriority DESC, o_comment DESC) = 1
)
SELECT *, 1 AS merge_no FROM earlier ANTI JOIN (FROM later WHERE NOT repeated) USING (o_orderkey)
UNION ALL
SELECT * EXCLUDE (repeated), 2 FROM later WHERE o_orderkey IS NULL AND NOT EXISTS (FROM later WHERE repeated)
UNION ALL
SELECT * EXCLUDE (repeated), 3 FROM later WHERE NOT repeated
