"""Equi-joins that handle heavily skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.sqltext import quote, quote_all

# Broadcasting this many 8-byte keys takes about 100 MB, including the hash table.
MAX_BROADCAST_KEYS = 2_000_000


def has_non_null_keys(keys: Sequence[str]) -> Column:
    """Return a predicate that all key columns are non-null. Only such rows can match in an equi-join."""
    return F.expr(" AND ".join(f"{key} IS NOT NULL" for key in quote_all(keys)))


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split skewed partitions.

    `on` maps left to right join keys, or lists names that both sides share; shared names appear
    once in the result. For non-inner joins, the potentially skewed side must be `left`.

    Spark splits a skewed join only if both inputs come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Joining facts to a deduplicated dimension breaks the
    first condition, and grouping by the key afterwards breaks the second. Adding a hash of the key
    as an extra join key gives the join its own partitioning, which restores both. Spark can still
    broadcast a side that it finds small enough.
    """
    key_mapping = on if isinstance(on, Mapping) else {key: key for key in on}
    aliases = {
        right_key: f"_join_key_{i}"
        for i, (left_key, right_key) in enumerate(key_mapping.items())
        if left_key == right_key
    }
    left_keys = list(key_mapping)
    right_keys = [
        aliases.get(right_key, right_key) for right_key in key_mapping.values()
    ]

    equality_op = "<=>" if nulls_match else "="
    key_types = _types(left, left_keys)
    conditions = [
        f"{quote(left_key)} {equality_op} {quote(right_key)}"
        for left_key, right_key in zip(left_keys, right_keys)
    ]
    conditions.append(
        f"{_digest(left_keys, key_types)} = {_digest(right_keys, key_types)}"
    )

    joined_df = left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*aliases.values())


class BatchKeys:
    """The keys of a batch with `size` rows, used to prefilter a target table to potential matches.

    This limits a small batch to a small subset of a large table. Keys are compared by 64-bit hash,
    which bounds the broadcast size for any key type; batches too large to broadcast use a shuffle join.
    Hash collisions can cause false positives, so callers must still match on the exact keys.
    """

    def __init__(self, batch: DataFrame, keys: Sequence[str], size: int):
        self.rows, self.keys = batch, keys
        self.is_small = size <= MAX_BROADCAST_KEYS
        self._digest = _digest(keys, _types(batch, keys))
        self._digests = batch.selectExpr(f"{self._digest} AS _batch_digest")

    def concerned(self, target_df: DataFrame) -> DataFrame:
        """Return the rows whose key hash is in the batch."""
        return self._filtered(target_df, "left_semi")

    def unconcerned(self, target_df: DataFrame) -> DataFrame:
        """Return the rows whose key hash is not in the batch, the exact complement of `concerned`."""
        return self._filtered(target_df, "left_anti")

    def _filtered(self, target_df: DataFrame, how: str) -> DataFrame:
        if self.is_small:
            return target_df.join(
                F.broadcast(self._digests),
                F.expr(f"{self._digest} = _batch_digest"),
                how,
            )
        hashed_df = target_df.selectExpr("*", f"{self._digest} AS _batch_digest")
        return skew_aware_join(
            hashed_df, self._digests.distinct(), ["_batch_digest"], how
        ).drop("_batch_digest")


def _types(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    column_types = {name.lower(): data_type for name, data_type in rows.dtypes}
    return [column_types[key.lower()] for key in keys]


def _digest(keys: Sequence[str], key_types: Sequence[str]) -> str:
    """Return SQL that hashes the keys. Hashes depend on data type, so both sides must use the same types."""
    return f"xxhash64({', '.join(f'try_cast({quote(key)} AS {data_type})' for key, data_type in zip(keys, key_types))})"
