-- The orders whose latest lines are missing, incomplete or do not add up.
SELECT o_orderkey, o_totalprice, count(l_orderkey) AS line_count,
    round(sum(charge), 2)::DECIMAL(38,2) AS line_total,
    CASE WHEN line_count = 0 THEN 'no_lines'
        WHEN o_totalprice IS NULL OR count(charge) < line_count THEN 'incomplete'
        WHEN line_total <> o_totalprice THEN 'mismatch' END AS problem
FROM {{latest_orders}}
LEFT JOIN (
    SELECT l_orderkey, l_extendedprice::DECIMAL(24,2) * (1 - l_discount) * (1 + l_tax) AS charge
    FROM {{latest_lines}}
) ON l_orderkey = o_orderkey
GROUP BY o_orderkey, o_totalprice
HAVING problem IS NOT NULL
