-- The base rows that the rows loaded from 1997 on add or change.
SELECT * EXCLUDE (l_quantity, l_extendedprice, loaded, known),
    sum(l_quantity) AS total_quantity, sum(l_extendedprice) AS total_extendedprice,
    if(bool_or(known), 'updated', 'inserted') AS change
FROM (
    SELECT *, coalesce(loaded < TIMESTAMP '1997-01-01', true) AS known FROM {{sales_combinations}}
)
GROUP BY ALL
HAVING NOT bool_or(known)
    OR sum(l_quantity) IS DISTINCT FROM sum(l_quantity) FILTER (known)
    OR sum(l_extendedprice) IS DISTINCT FROM sum(l_extendedprice) FILTER (known)
