-- Each order row with its customer's latest name, nation and region.
SELECT o_orderkey, o_totalprice, c_custkey, c_name, nation_name, region_name
FROM {{stream_orders_enriched}}
