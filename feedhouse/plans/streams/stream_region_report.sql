-- The regional report over all raw rows, in whatever order they arrived.
SELECT * FROM {{region_analytics_report}}
