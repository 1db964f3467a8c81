"""Compare an incoming batch with the target table without modifying either."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.sqltext import quote, quote_all, text_literal
from feedhouse.operators.joins import skew_aware_join, has_non_null_keys
from feedhouse.operators.tracking import get_business_columns


def match_keys(
    target_df: DataFrame, staged_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count staged and target rows per key and classify each key's merge outcome.

    `outcome` is "matched", "new" (staged only), "absent" (target only; loads never delete it) or
    "null_key" (can never match). Uses a single aggregation over the union instead of a join.
    """
    key_columns = quote_all(keys)
    combined_df = staged_df.selectExpr(*key_columns, "true AS _staged").unionByName(
        target_df.selectExpr(*key_columns, "false AS _staged")
    )
    counts_df = combined_df.groupBy(*key_columns).agg(
        F.count_if("_staged").alias("staged_records"),
        F.count_if(~F.col("_staged")).alias("stored_rows"),
    )
    outcome = (
        F.when(~has_non_null_keys(keys), "null_key")
        .when(F.col("stored_rows") == 0, "new")
        .when(F.col("staged_records") == 0, "absent")
        .otherwise("matched")
    )
    return counts_df.withColumn("outcome", outcome)


def diff_columns(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return old and new values, as strings, wherever a tracked row differs from its matching batch row.

    `batch_df` must have at most one row per key. Values are compared with null-safe equality.
    """
    columns = get_business_columns(target_df)
    values_struct = F.struct(*quote_all(columns))
    incoming_df = batch_df.select(*quote_all(keys), values_struct.alias("_new"))
    comparisons_sql = ", ".join(
        f"""if({quote(name)} <=> _new.{quote(name)}, NULL, struct(
                {text_literal(name.lower())} AS column_name,
                CAST({quote(name)} AS string) AS old_value,
                CAST(_new.{quote(name)} AS string) AS new_value))""" for name in columns
    )
    id_columns = [*quote_all(keys), "current_flag", "start_date"]
    return (
        skew_aware_join(target_df, incoming_df, keys)
        .filter(values_struct != F.col("_new"))
        .selectExpr(*id_columns, f"explode(array({comparisons_sql})) AS _change")
        .filter("_change IS NOT NULL")
        .selectExpr(*id_columns, "_change.*")
    )


def diff_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `source_df` rows that an upsert into `target_df` would insert or that have changed values.

    Adds `change` ("inserted" or "updated") and `changed_columns`, the columns that differ in an updated row.
    """
    existing_df = target_df.select(
        *quote_all(keys), F.struct(*quote_all(source_df.columns)).alias("_old")
    )
    equality_exprs = {
        name.lower(): f"{quote(name)} <=> _old.{quote(name)}"
        for name in source_df.columns
    }
    changed_names_sql = ", ".join(
        f"if({is_equal}, '', {text_literal(name)})"
        for name, is_equal in equality_exprs.items()
    )
    changed_df = skew_aware_join(source_df, existing_df, keys, "left").filter(
        f"_old IS NULL OR NOT ({' AND '.join(equality_exprs.values())})"
    )
    return changed_df.selectExpr(
        *quote_all(source_df.columns),
        "if(_old IS NULL, 'inserted', 'updated') AS change",
        # array_remove supports codegen, whereas array_compact would be interpreted for every row.
        f"if(_old IS NULL, array(), array_remove(array({changed_names_sql}), '')) AS changed_columns",
    )
