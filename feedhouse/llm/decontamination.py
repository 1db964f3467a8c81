"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton and a single scan of each text.

Texts are normalised to words: runs of digits, letters and non-ASCII characters, with A-Z
lower-cased. Each item is split into *anchors* of half a window, so every window contains a complete
anchor and the automaton stores each benchmark word only once. When an anchor matches, the few
surrounding windows are verified by exact lookup. An item shorter than a window is its own anchor.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.batches import Kernel, with_computed_columns
from feedhouse.llm.columns import column, text_of, wrap_rows_in_struct
from feedhouse.scratch import materialize

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

_SPANS_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)

Item = tuple[str | None, bytes]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_column: str = "text",
    item_column: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window: int = 13,
    contaminated_percent: int = 5,
    automaton_bytes: int = 2_400_000,
) -> DataFrame:
    """Find the passages in each document that match `window` consecutive words of a benchmark item.

    Each column in `item_texts`, such as a question and its answer, is windowed separately; a shorter
    text is a single window. Adds `n_words`, `n_hit` (matched word count), `item_ids` (sorted strings),
    `spans` (matched passages as word offsets and code point offsets in the original text, end exclusive)
    and `contaminated` (at least one word and at least `contaminated_percent` of all words matched).

    An automaton uses about 100 bytes of worker memory per byte of benchmark text. A benchmark larger than
    `automaton_bytes` is broadcast and searched in chunks of that size, with the same result.

    Null and empty texts have no words in either input, and long texts are scanned in full. An item
    with a null id still matches but is not listed, and a duplicate item is listed once. Documents are
    evaluated independently, so empty input returns no rows, and an empty benchmark matches nothing.
    Existing columns with the output names are overwritten, and all others are preserved.
    """
    if window < 1:
        raise ValueError("A window must have at least one word.")
    prior_matches = F.array().cast("array<string>").alias("item_ids"), F.array().cast(
        _SPANS_TYPE
    ).alias("spans")
    for chunk_index, items in enumerate(
        _iter_benchmark_chunks(benchmark, item_column, item_texts, automaton_bytes)
    ):
        if chunk_index:
            docs = materialize(docs, "decontamination")
            prior_matches = (F.col("item_ids"), F.col("spans"))
        kernel_factory = partial(
            _build_scan_kernel, docs.sparkSession.sparkContext.broadcast(items), window
        )
        docs = with_computed_columns(
            docs,
            F.struct(text_of(text_column).alias("text"), *prior_matches),
            _RESULT_SCHEMA,
            kernel_factory,
        )
    n_hit = F.col("n_hit")
    return docs.withColumn(
        "contaminated",
        (n_hit > 0) & (n_hit * 100 >= F.col("n_words") * contaminated_percent),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text_column: str = "text", **options
) -> DataFrame:
    """Drop the documents that `find_benchmark_passages` flags as contaminated, leaving the rest unchanged."""
    flagged = find_benchmark_passages(
        wrap_rows_in_struct(docs, text_column), benchmark, **options
    )
    return flagged.filter("NOT contaminated").select("row.*")


def _iter_benchmark_chunks(
    benchmark: DataFrame, item_column: str, item_texts: Sequence[str], max_bytes: int
) -> Iterator[list[Item]]:
    """Yield at least one chunk of benchmark texts, each within `max_bytes` or holding a single oversized text."""
    texts = F.explode(F.array(*map(text_of, item_texts)))
    chunk, chunk_bytes = [], 0
    for item_id, text in benchmark.select(
        column(item_column).cast("string"), texts
    ).toLocalIterator():
        encoded = text.encode()
        if chunk and chunk_bytes + len(encoded) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, encoded))
        chunk_bytes += len(encoded)
    yield chunk


class _BenchmarkIndex:
    """An automaton over a benchmark's anchors, with a lookup from each window to the items containing it."""

    def __init__(self, items: Iterable[Item], window: int):
        self._window = window
        self._anchor = (window + 1) // 2
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._owners: dict[bytes, list[str | None]] = {}
        for item_id, text in items:
            if not (words := text.translate(_NORMALIZATION_TABLE).split()):
                continue
            for start in range(max(1, len(words) - window + 1)):
                item_ids = self._owners.setdefault(
                    b" ".join(words[start : start + window]), [item_id]
                )
                if item_ids[-1] != item_id:
                    item_ids.append(item_id)
            length = len(words) if len(words) < window else self._anchor
            for start in range(0, len(words) - length + 1, length):
                self._automaton.add_word(
                    f" {b' '.join(words[start : start + length]).decode('latin-1')} ",
                    length,
                )
        self._automaton.make_automaton()

    def search(self, normalized: bytes) -> tuple[list[tuple[int, int]], set[str]]:
        """Return the word ranges and item ids of matching windows. Expects a single space around each word."""
        hits = (
            list(self._automaton.iter(normalized.decode("latin-1")))
            if self._owners
            else []
        )
        if not hits:
            return [], set()
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized, np.uint8) == _SPACE
        ).tolist()
        candidates = set()
        for offset, length in hits:
            # A hit ends on a space, so the number of preceding spaces is its exclusive end word index.
            end = bisect_left(space_offsets, offset)
            candidates.add((end - length, end))
            if length == self._anchor:
                window_ends = range(
                    max(end, self._window),
                    min(end - length + self._window + 1, len(space_offsets)),
                )
                candidates.update(
                    (window_end - self._window, window_end)
                    for window_end in window_ends
                )

        ranges, matched_windows = [], set()
        for start, end in candidates:
            if (
                words := normalized[space_offsets[start] + 1 : space_offsets[end]]
            ) in self._owners:
                ranges.append((start, end))
                matched_windows.add(words)
        return ranges, set().union(*map(self._owners.get, matched_windows)) - {None}


def _build_scan_kernel(items: Broadcast, window: int) -> Kernel:
    benchmark = _BenchmarkIndex(items.value, window)

    def scan_batch(batch: pa.StructArray) -> Iterable[Sequence]:
        texts = batch.field("text").cast(pa.binary()).to_pylist()
        prior_matches = (
            batch.field("item_ids").to_pylist(),
            batch.field("spans").to_pylist(),
        )
        return zip(*map(partial(_scan_text, benchmark), texts, *prior_matches))

    return scan_batch


def _scan_text(
    benchmark: _BenchmarkIndex, text: bytes, item_ids: list[str], spans: list[dict]
) -> tuple:
    """Scan one text and merge its matches with those from previous benchmark chunks."""
    normalized = np.frombuffer(b" %b " % text.translate(_NORMALIZATION_TABLE), np.uint8)
    in_word = normalized != _SPACE
    n_words = np.count_nonzero(in_word[1:] > in_word[:-1])
    ranges, matched_ids = benchmark.search(
        normalized[np.concatenate([[True], in_word[1:] | in_word[:-1]])].tobytes()
    )
    if ranges:
        ranges += [(span["first_word"], span["end_word"]) for span in spans]
        spans = _word_ranges_to_spans(_merge_ranges(ranges), text, in_word)
        item_ids = sorted(matched_ids.union(item_ids))
    return (
        n_words,
        sum(span["end_word"] - span["first_word"] for span in spans),
        item_ids,
        spans,
    )


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _word_ranges_to_spans(
    ranges: list[list[int]], text: bytes, in_word: np.ndarray
) -> list[dict]:
    """Map word ranges to code point offsets in the original text."""
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    starts, ends = (
        (boundaries - continuation_offsets.searchsorted(boundaries)).reshape(-1, 2).T
    )
    return [
        dict(first_word=start, end_word=end, start=starts[start], end=ends[end - 1])
        for start, end in ranges
    ]
