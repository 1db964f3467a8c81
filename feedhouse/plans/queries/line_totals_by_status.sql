-- The lines per return flag, status and ship mode.
SELECT l_returnflag, l_linestatus, l_shipmode, count(l_orderkey) AS line_count,
    sum(l_quantity) AS total_quantity, sum(l_extendedprice) AS total_extendedprice
FROM raw_lineitem
GROUP BY ALL
