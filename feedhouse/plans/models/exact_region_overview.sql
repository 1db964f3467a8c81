-- The true counts that the regional overview estimates.
SELECT CASE grouping(region_name, nation_name)
        WHEN 0 THEN 'nation' WHEN 1 THEN 'region' ELSE 'all' END AS level,
    region_name, nation_name,
    count(DISTINCT customer_name) AS customers, count(DISTINCT o_orderkey) AS orders
FROM {{sales_combinations}}
GROUP BY ROLLUP (region_name, nation_name)
HAVING count(*) > 0
