-- Sales, cost and margin of the 1995 lines per supplier and brand.
SELECT s_suppkey, s_name, p_brand, count(*) AS line_count,
    sum(l_extendedprice) AS total_extendedprice,
    sum(l_quantity::DECIMAL(24,2) * ps_supplycost) AS total_cost,
    total_extendedprice - total_cost AS margin
FROM {{fact_lineitem}}
JOIN {{dim_part}} ON l_partkey = p_partkey AND l_suppkey = ps_suppkey
JOIN {{dim_supplier}} ON l_suppkey = s_suppkey
WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL AND ps_supplycost IS NOT NULL
GROUP BY s_suppkey, s_name, p_brand
