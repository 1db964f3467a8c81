"""The order warehouse: dimensions, facts and reports built from the raw layer.

Each model consists of a DataFrame transformation and a `refresh_` function that writes the result to
a warehouse. Models ignore `current_flag`: loads can expire a row without inserting a new version, so
an expired row may be the only one for its key. The dimensions expect regions, nations and products
to have one row per key.
"""
