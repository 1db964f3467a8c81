-- The lines numbered from 1: first the earlier loaded, then the rest.
SELECT row_number() OVER (
        ORDER BY (start_date IS NULL OR start_date < TIMESTAMP '1995-07-01') DESC,
            l_orderkey NULLS FIRST, l_linenumber NULLS FIRST, start_date NULLS FIRST
    ) AS line_id,
    l_orderkey, l_linenumber, start_date
FROM raw_lineitem
