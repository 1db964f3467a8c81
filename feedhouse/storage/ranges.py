"""Range partitioning for large tables, so that a batch touches only the folders that cover its keys."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StructField, TimestampNTZType

from feedhouse.functions.clock import to_micros
from feedhouse.functions.sqltext import quote
from feedhouse.storage.filesystem import FileSystem
from feedhouse.storage.table import Draft, KeyRange, Table

# A range larger than this is split when rewritten. These three settings affect only the file layout.
RANGE_BYTES = 1 << 30
_MAX_RANGES = 1024
_MAX_SPLITS_PER_WRITE = 64

_LOWEST, _BEYOND_HIGHEST = -(2**63), 2**63

Transform = Callable[[DataFrame], DataFrame]


class AffectedRanges:
    """The ranges of `table` that may contain the `key` values in `batch`, found without a table scan.

    `stored` holds the rows of the affected folders, and `spared` the unaffected folders. Folders that
    are not range-partitioned by this key, such as appended ones, always count as affected.
    """

    def __init__(self, table: Table, batch: DataFrame, key: str):
        self._table, self._key = table, key.lower()
        self._place = _place(
            next(field for field in table.schema if field.name.lower() == self._key)
        )
        ranges = {
            folder: bounds
            for folder, bounds in table.folders.items()
            if bounds and bounds.key == self._key
        }
        self._edges = sorted(
            {_LOWEST, _BEYOND_HIGHEST}.union(
                *(bounds[1:] for bounds in ranges.values())
            )
        )

        range_indexes = (
            batch.select(self._number(self._edges)).distinct().collect()
            if ranges
            else [(0,)]
        )
        affected_starts = [self._edges[index] for (index,) in range_indexes]
        unaffected = {
            f: bounds
            for f, bounds in ranges.items()
            if not any(bounds.low <= start < bounds.end for start in affected_starts)
        }
        self._taken = {
            folder: bounds
            for folder, bounds in table.folders.items()
            if folder not in unaffected
        }
        self.folders_per_range = len(self._taken) / max(1, len(affected_starts))
        self.stored = table.read(Draft(table.schema, self._taken))
        self.spared = Draft(table.schema, unaffected)

    def replacement(
        self, rows: DataFrame, final_transform: Transform = lambda rows: rows
    ) -> Draft:
        """Write the rows that replace `stored`, splitting ranges that have grown too large.

        `final_transform` runs in the write tasks, where observed counts stay exact even if a stage is retried.
        """
        total_bytes = sum(
            FileSystem(self._table.spark, folder).size(folder) for folder in self._taken
        )
        splits_needed = -(-total_bytes // RANGE_BYTES) - max(
            1, len(set(self._taken.values()) - {None})
        )
        num_splits = min(
            splits_needed, _MAX_SPLITS_PER_WRITE, _MAX_RANGES + 1 - len(self._edges)
        )
        quantiles = [i / (num_splits + 1) for i in range(1, num_splits + 1)]
        split_points = (
            quantiles
            and self.stored.agg(F.percentile_approx(self._place, quantiles)).first()[0]
        )
        return self._written(
            rows, sorted({*self._edges, *(split_points or ())}), final_transform
        )

    def addition(self, draft: Draft) -> Draft:
        """Partition a draft's rows by the table's existing ranges, ready to be appended."""
        return (
            draft
            if len(self._edges) == 2
            else self._written(self._table.read(draft), self._edges)
        )

    def _written(
        self,
        rows: DataFrame,
        boundaries: Sequence[int],
        final_transform: Transform = lambda rows: rows,
    ) -> Draft:
        if len(boundaries) == 2:
            return self._table.draft(final_transform(rows))
        rebalanced_df = final_transform(
            rows.withColumn("_range", self._number(boundaries)).hint(
                "rebalance", "_range"
            )
        )
        ranges = [KeyRange(self._key, low, end) for low, end in pairwise(boundaries)]
        folders = {
            folder: ranges[int(index)]
            for index, folder in self._table.parts(rebalanced_df, "_range").items()
        }
        return Draft(rebalanced_df.drop("_range").schema.toNullable(), folders)

    def _number(self, boundaries: Sequence[int], first: int = 0) -> Column:
        """Build an expression that finds a row's range index by binary search."""
        if len(boundaries) == 2:
            return F.lit(first)
        mid = len(boundaries) // 2
        left = self._number(boundaries[: mid + 1], first)
        right = self._number(boundaries[mid:], first + mid)
        return F.when(self._place < boundaries[mid], left).otherwise(right)


def _place(key: StructField) -> Column:
    """Map a key to a bigint. Numbers, dates and NTZ timestamps keep their order, so recent keys are co-located."""
    value = F.col(quote(key.name)).try_cast(key.dataType)
    if isinstance(key.dataType, NumericType):
        range_value = value.try_cast("bigint")
    elif isinstance(key.dataType, DateType | TimestampNTZType):
        range_value = to_micros(value.cast("timestamp_ntz"))
    else:
        range_value = F.xxhash64(value)
    return F.coalesce(range_value, F.lit(0).cast("bigint"))
