"""Helpers for referencing and naming columns safely in DataFrames with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.sqltext import quote


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or spaces."""
    return F.col(quote(name))


def text_of(name: str) -> Column:
    """Read a column as text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def get_unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def wrap_rows_in_struct(docs: DataFrame, text_column: str) -> DataFrame:
    """Select `text` and a `row` struct of all columns, so a filter's temporary columns cannot overwrite them."""
    return docs.select(F.struct("*").alias("row"), column(text_column).alias("text"))
