-- One row for each change of an order, ending where the next begins.
WITH sightings AS (
    SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority,
        o_clerk, o_shippriority, o_comment, start_date
    FROM raw_orders
    WHERE o_orderkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o_orderkey, start_date ORDER BY o_custkey DESC,
        o_orderstatus DESC, o_totalprice DESC, o_orderdate DESC, o_orderpriority DESC, o_clerk DESC,
        o_shippriority DESC, o_comment DESC) = 1
), changes AS (
    SELECT *, [o_custkey::VARCHAR, o_orderstatus::VARCHAR, o_totalprice::VARCHAR,
        o_orderdate::VARCHAR, o_orderpriority::VARCHAR, o_clerk::VARCHAR, o_shippriority::VARCHAR,
        o_comment::VARCHAR] AS content
    FROM sightings
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY o_orderkey ORDER BY start_date NULLS FIRST)
)
SELECT * EXCLUDE (start_date, content),
    lead(start_date) OVER later IS NULL AS current_flag, start_date,
    lead(start_date) OVER later AS end_date
FROM changes
WINDOW later AS (PARTITION BY o_orderkey ORDER BY start_date NULLS FIRST)
