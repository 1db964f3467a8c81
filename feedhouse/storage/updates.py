"""Ways to bring new rows into a stored table. Merges rewrite only the key ranges that they touch."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from feedhouse.functions.declared_types import DeclaredColumn, schema_of
from feedhouse.functions.sqltext import quote_all
from feedhouse.operators.conform import MISFIT, cast_to, with_fit
from feedhouse.operators.joins import (
    MAX_BROADCAST_KEYS,
    BatchKeys,
    balanced_join,
    has_key,
)
from feedhouse.operators.sequence import sorted_evenly, with_sequence
from feedhouse.storage.ranges import TouchedRanges
from feedhouse.storage.table import Draft, Marks, Table

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)

_FOLDERS_BEFORE_FOLDING = 8


class RepeatedKey(ValueError):
    """A merge was refused because its source has several rows for one key."""


class Written(NamedTuple):
    """A draft of a table, read back as `rows`, of which there are `size`."""

    draft: Draft
    rows: DataFrame
    size: int

    def batch_keys(self, names: Sequence[str]) -> BatchKeys:
        return BatchKeys(self.rows, names, self.size)


def write_beside(table: Table, rows: DataFrame) -> Written:
    """Compute `rows` once, into a draft of `table`, counting them on the way.

    Unless the draft is published, the table's next change removes it.
    """
    seen = Observation()
    draft = table.draft(
        table.in_own_types(rows).observe(seen, F.count("*").alias("size"))
    )
    return Written(draft, table.read(draft), seen.get["size"])


def write_fitting(
    table: Table, rows: DataFrame, columns: Sequence[DeclaredColumn], set_aside: Table
) -> Written:
    """Like `write_beside`, but add the rows that do not fit the declared `columns` to `set_aside` instead.

    One write serves both. A missing `table` is created with those columns.
    """
    schema = table.create(schema_of(columns)).schema
    seen = Observation()
    fits = F.isnull(MISFIT)
    judged = cast_to(with_fit(rows, columns), schema, keep=[MISFIT]).observe(
        seen, F.count_if(fits).alias("size")
    )
    parts = table.parts(judged.withColumn("_fits", fits), "_fits")
    fitting, misfits = (
        {parts[value]: None} if value in parts else {} for value in ("true", "false")
    )
    set_aside.append(table.read(Draft(judged.schema, misfits)).select(f"{MISFIT}.*"))
    draft = Draft(schema, fitting)
    return Written(draft, table.read(draft), seen.get["size"] if fitting else 0)


def upsert(table: Table, source: DataFrame | Written, keys: Sequence[str]) -> Table:
    """Merge `source` into `table` as type 1. A missing table is created.

    A source row takes the place of the stored row with its key, nulls included; new keys are added
    and all other rows stay. A key that holds a null matches nothing, and may occur many times. Any
    other key that `source` repeats raises `RepeatedKey`, and the table stays as it was.
    """
    incoming = source if isinstance(source, Written) else write_beside(table, source)
    counts = (
        incoming.rows.filter(has_key(keys))
        .groupBy(*quote_all(keys))
        .agg(F.count("*").alias("_rows"))
    )
    example = counts.filter("_rows > 1").agg(F.min(F.struct("*"))).collect()[0][0]
    if example is not None:
        table.discard(incoming.draft)
        key = ", ".join(f"{name} = {value!r}" for name, value in zip(keys, example))
        raise RepeatedKey(
            f"The merge was refused, because its source has {example[-1]} rows with {key}."
        )
    return _replace_matches(table, incoming, keys, grouped=False)


def replace_groups(
    table: Table, source: DataFrame, keys: Sequence[str], within: Column | None = None
) -> Table:
    """Merge on a key that many rows may share, such as the order of a line. Null is a key too.

    For each key of `source`, its source rows replace its stored rows, so doing it twice changes
    nothing. If `within` is given, only rows that meet it take part, on either side.
    """
    if within is not None:
        source = source.filter(within)
    return _replace_matches(
        table, write_beside(table, source), keys, grouped=True, within=within
    )


def rewrite_keys(
    table: Table,
    batch: BatchKeys,
    change: Callable[[DataFrame], DataFrame],
    marks: Marks | None = None,
) -> Table:
    """Replace the stored rows that a batch concerns by what `change` makes of them."""
    touched = TouchedRanges(table, batch.rows, batch.keys[0])
    rows = batch.unconcerned(touched.stored).unionByName(
        change(batch.concerned(touched.stored))
    )
    return table.publish(
        touched.spared, touched.replacement(table.in_own_types(rows)), marks=marks
    )


def stored_rows_of(table: Table, batch: BatchKeys) -> DataFrame:
    """Return the stored rows that a batch concerns, reading only the folders that can hold them."""
    return batch.concerned(TouchedRanges(table, batch.rows, batch.keys[0]).stored)


def accumulate(
    table: Table,
    added: Written,
    key: str,
    fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    marks: Marks | None = None,
) -> Table:
    """Add rows to a table that is looked up by `key`, such as the state of a stream.

    Once the touched ranges have gathered many folders, they are rewritten through `fold`, which
    may drop or sum up superseded rows. So neither reads nor writes grow with the number of batches.
    """
    touched = TouchedRanges(table, added.rows, key)
    if touched.folders_per_range < _FOLDERS_BEFORE_FOLDING:
        return table.publish(touched.addition(added.draft), append=True, marks=marks)
    folded = table.in_own_types(fold(touched.stored.unionByName(added.rows)))
    return table.publish(touched.spared, touched.replacement(folded), marks=marks)


def compact(table: Table, order_by: Sequence[str] = ()) -> Table:
    """Rewrite the many small files that frequent loads leave into few large ones, sorted if asked.

    This also undoes the table's key ranges, so the next merge cuts even ones.
    """
    rows = table.read()
    compacted = sorted_evenly(rows, order_by) if order_by else rows.hint("rebalance")
    return table.publish(table.draft(compacted), totals=table.totals)


def highest_id(table: Table, id_column: str) -> int:
    """Return the greatest id in `table`, or 0 if it is missing or empty."""
    return (
        (table.read().agg(F.max(id_column)).first()[0] or 0) if table.has_files() else 0
    )


def append_numbered(
    table: Table, rows: DataFrame, id_column: str, order_by: Sequence[str]
) -> Table:
    """Append `rows` with consecutive ids, in sort order, that go on from the table's highest."""
    return table.append(
        with_sequence(rows, id_column, order_by, highest_id(table, id_column))
    )


def _replace_matches(
    table: Table,
    incoming: Written,
    keys: Sequence[str],
    *,
    grouped: bool,
    within: Column | None = None,
) -> Table:
    """Publish `incoming` together with the stored rows that it does not match.

    If its keys are few and narrow enough to broadcast, the stored rows need no shuffle to meet them.
    """
    if not table.has_files():
        return table.publish(incoming.draft)

    replaced = incoming.rows.select(*quote_all(keys))
    if grouped:
        replaced = replaced.distinct()
    narrow = all(isinstance(key.dataType, _FIXED_WIDTH) for key in replaced.schema)
    if narrow and incoming.size * len(keys) <= MAX_BROADCAST_KEYS:
        replaced = F.broadcast(replaced)

    touched = TouchedRanges(table, incoming.rows, keys[0])
    in_reach = touched.stored if within is None else touched.stored.filter(within)
    kept = balanced_join(in_reach, replaced, keys, "left_anti", nulls_match=grouped)
    if within is not None:
        kept = kept.unionByName(touched.stored.filter(~within.eqNullSafe(True)))
    return table.publish(touched.spared, touched.replacement(kept), incoming.draft)
