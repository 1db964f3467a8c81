"""Generic DataFrame transformations, independent of any feed or table.

All are designed for skewed inputs, where a single key may account for a large share of the rows.
"""
