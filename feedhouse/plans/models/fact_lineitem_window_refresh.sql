-- The earlier lines, with the 1995 lines of some orders replaced by those orders' later ones.
WITH source AS (
    SELECT * EXCLUDE (current_flag, start_date, end_date) FROM raw_lineitem
    WHERE start_date >= TIMESTAMP '1995-07-01'
        AND l_shipdate BETWEEN DATE '1995-01-01' AND DATE '1995-12-31'
)
SELECT * EXCLUDE (current_flag, start_date, end_date)
FROM raw_lineitem t
WHERE (start_date IS NULL OR start_date < TIMESTAMP '1995-07-01')
    AND NOT (
        coalesce(l_shipdate BETWEEN DATE '1995-01-01' AND DATE '1995-12-31', false)
        AND EXISTS (FROM source s WHERE s.l_orderkey IS NOT DISTINCT FROM t.l_orderkey))
UNION ALL
SELECT * FROM source
