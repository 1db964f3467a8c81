-- The regional report over all raw rows, whatever the base held when the view was published.
SELECT * FROM {{region_analytics_report}}
