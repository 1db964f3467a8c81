"""Predefined jobs that run the library end to end on a snapshot of the order warehouse.

Every job takes `(spark, snapshot)` and returns a DataFrame. Writes go to a sandbox under
`spark.checkpoint.dir`, which leaves the snapshot unchanged and allows dry runs. Most jobs have an
accompanying `.sql` file with an equivalent DuckDB query.
"""
