-- Each order's row from the later of the two runs in which it could be enriched and stored.
WITH per_run AS (
    SELECT *, (start_date IS NULL OR start_date < TIMESTAMP '1995-07-01') AS first_run
    FROM raw_orders
    QUALIFY o_orderkey IS NULL
        OR row_number() OVER (PARTITION BY o_orderkey, first_run ORDER BY start_date DESC,
            o_custkey DESC, o_orderstatus DESC, o_totalprice DESC, o_orderdate DESC,
            o_orderpriority DESC, o_clerk DESC, o_shippriority DESC, o_comment DESC) = 1
)
SELECT c.*, o.* EXCLUDE (o_custkey, current_flag, start_date, end_date, first_run),
    n_name, n_regionkey, n_comment, r_name AS region_name, r_comment AS region_comment
FROM per_run o
JOIN {{latest_customers}} c ON o_custkey = c_custkey
JOIN {{dim_location}} ON c_nationkey = n_nationkey
WHERE (length(c_name) > 100 OR length(c_address) > 200 OR length(o_orderstatus) > 1
    OR greatest(length(c_comment), length(o_comment)) > 500
    OR greatest(length(n_comment), length(r_comment)) > 255
    OR greatest(length(c_phone), length(c_mktsegment), length(o_orderpriority), length(o_clerk),
        length(n_name), length(r_name)) > 50) IS NOT TRUE
QUALIFY o_orderkey IS NULL OR row_number() OVER (PARTITION BY o_orderkey ORDER BY first_run) = 1
