"""Run vectorized Python functions in Spark tasks on Arrow batches of a few megabytes."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feedhouse.llm.columns import get_unique_column_name
from feedhouse.workers import ship_library

# Intermediate arrays can be up to twenty times the size of the input text.
SLICE_BYTES = 5 << 20

Kernel = Callable[[pa.Array], Sequence]


def with_computed_columns(
    df: DataFrame, source: Column, output_ddl: str, create_kernel: Callable[[], Kernel]
) -> DataFrame:
    """Add the columns declared in `output_ddl`, computed from `source` in one pass.

    `create_kernel` is called once per task. The kernel takes a slice of `source` and returns one
    sequence per output column. Only `source` is transferred from the JVM to Python.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    @_with_memory_release
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or create_kernel()
            for chunk in slices(batch):
                arrays = [
                    _to_arrow_array(values, field.type)
                    for values, field in zip(kernel(chunk), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Kernels are deterministic, but marking the UDF nondeterministic stops Spark from re-evaluating it in filters.
    result_col = F.arrow_udf(compute, schema).asNondeterministic()(source)
    tmp_name = get_unique_column_name(df, "computed")
    return (
        df.withColumn(tmp_name, result_col)
        .withColumns({f: F.col(tmp_name)[f] for f in schema.names})
        .drop(tmp_name)
    )


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    process_group: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    output_ddl: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Group rows by non-null `keys` and stream each group's record batches to `process_group`.

    `process_group` yields sequences of output columns. Groups are compute-heavy relative to their
    size, so the partition count is fixed to prevent adaptive query execution from coalescing partitions.
    """
    spark = df.sparkSession
    ship_library(spark)
    schema = StructType.fromDDL(output_ddl)
    fields = pa.schema(to_arrow_type(schema))

    @_with_memory_release
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keyed_batches in groupby(
            _split_batches_by_key(batches, keys), itemgetter(0)
        ):
            for columns in process_group(map(itemgetter(1), keyed_batches)):
                yield pa.record_batch(
                    [
                        _to_arrow_array(v, f.type)
                        for v, f in zip(columns, fields, strict=True)
                    ],
                    fields,
                )

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(compute, schema)
    )


def slices(values: pa.Array | pa.RecordBatch) -> Iterator:
    """Split `values` into non-empty slices of at most `SLICE_BYTES`. A single row may exceed the limit."""
    if len(values) > 1 and values.nbytes > SLICE_BYTES:
        step = max(1, len(values) * SLICE_BYTES * 3 // (4 * values.nbytes))
        for start in range(0, len(values), step):
            yield from slices(values.slice(start, step))
    elif len(values):
        yield (
            values.cast(pa.string())
            if isinstance(values, pa.LargeStringArray)
            else values
        )


def get_value_offsets(values: pa.Array) -> np.ndarray:
    """Return the data buffer offsets of a string or binary array, including the final end offset."""
    return np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode, so each distinct word is processed once.

    Returns the dictionary of distinct words, the flattened dictionary indices of all words, and
    each text's offsets into those indices.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    empty_positions = np.flatnonzero(codes == pc.index(words.dictionary, "").as_py())
    return (
        words.dictionary,
        np.delete(codes, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )


def _with_memory_release(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Release freed memory to the OS after `task`, so idle workers don't hold memory that others need."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield tuple(key_values[start].tolist()), batch.slice(start, end - start)


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
