-- The loosely typed orders that fit the declared types.
SELECT o_orderkey, o_custkey, o_orderstatus, price AS o_totalprice,
    o_orderdate::DATE AS o_orderdate, o_orderpriority
FROM (SELECT *, try_cast(o_totalprice::VARCHAR AS DECIMAL(12,2)) AS price FROM orders)
WHERE (o_totalprice IS NULL OR price IS NOT NULL)
    AND (length(o_orderstatus) > 1 OR length(o_orderpriority) > 50) IS NOT TRUE
