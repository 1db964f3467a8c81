"""Cast DataFrames to the schema of their target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedhouse.functions.declared_types import DeclaredColumn
from feedhouse.functions.sqltext import quote, text_literal

REJECTED_ROW = "_misfit"


def cast_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns by name to match the order and types of `schema`, then append those in `keep`.

    A value that cannot be cast fails the job, whether or not the session is in ANSI mode.
    """
    source_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }
    select_exprs = []
    for field in schema:
        name = quote(field.name)
        target_type = field.dataType.simpleString()
        if source_types.get(field.name.lower()) == target_type:
            select_exprs.append(name)
            continue
        error_message = text_literal(
            f"A value of {field.name} does not fit {target_type}."
        )
        error_sql = f"if({name} IS NULL, NULL, raise_error({error_message}))"
        select_exprs.append(
            f"coalesce(try_cast({name} AS {target_type}), {error_sql}) AS {name}"
        )
    return df.selectExpr(*select_exprs, *map(quote, keep))


def conform_to_columns(df: DataFrame, columns: Sequence[DeclaredColumn]) -> DataFrame:
    """Cast `df` to the declared `columns` and append the `REJECTED_ROW` column.

    `REJECTED_ROW` is null for valid rows. Otherwise it holds the original row plus `misfit_column`,
    the name of the first column that failed to cast.
    """
    cast_exprs = {
        column.name: column.type.from_value(quote(column.name)) for column in columns
    }
    when_clauses = " ".join(
        f"WHEN {quote(name)} IS NOT NULL AND {cast_sql} IS NULL THEN {text_literal(name)}"
        for name, cast_sql in cast_exprs.items()
    )
    return df.selectExpr("*", f"CASE {when_clauses} END AS misfit_column").selectExpr(
        *[f"{cast_sql} AS {quote(name)}" for name, cast_sql in cast_exprs.items()],
        f"if(misfit_column IS NULL, NULL, struct(*)) AS {REJECTED_ROW}",
    )
