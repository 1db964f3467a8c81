-- The line totals per order row and customer row.
SELECT * EXCLUDE (l_quantity, l_extendedprice, loaded),
    sum(l_quantity) AS total_quantity, sum(l_extendedprice) AS total_extendedprice
FROM {{sales_combinations}}
GROUP BY ALL
