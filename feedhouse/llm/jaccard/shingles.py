"""Convert texts to sets of word n-grams (shingles), each represented by a 64-bit hash."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from feedhouse.llm.batches import lengths_to_offsets, split_words, with_computed_columns
from feedhouse.llm.columns import text_of

# An odd constant with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(
    texts: DataFrame, width: int, kept: Callable[[int], int]
) -> DataFrame:
    """Replace `text` with its shingle set's `size`, 128-bit `fingerprint` and `kept(size)` smallest `shingles`.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text with fewer than `width` words
    produces a single shingle, and a text with no words produces none.
    """
    kernel = partial(_summarize_shingle_sets, width=width, kept=kept)
    result_schema = "size bigint, fingerprint binary, shingles array<bigint>"
    return with_computed_columns(
        texts, text_of("text"), result_schema, lambda: kernel
    ).drop("text")


def _summarize_shingle_sets(
    texts: pa.Array, width: int, kept: Callable[[int], int]
) -> tuple:
    shingle_sets = _hash_shingle_sets(texts, width)
    prefixes = [shingles[: kept(len(shingles))] for shingles in shingle_sets]
    offsets = pa.array(
        lengths_to_offsets([len(prefix) for prefix in prefixes]), pa.int32()
    )
    return (
        [len(shingles) for shingles in shingle_sets],
        [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        pa.ListArray.from_arrays(offsets, np.concatenate(prefixes)),
    )


def _hash_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    vocabulary, word_ids, offsets = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(vocabulary)
    )[word_ids]
    window_hashes = _hash_windows(word_hashes, width)
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(window_hashes[start : end - width + 1])
            shingle_sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
        else:
            shingle_sets.append(
                _hash_windows(word_hashes[start:end], max(1, end - start))
            )
    return shingle_sets


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(0, len(word_hashes) - width + 1)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes ^= word_hashes[offset : offset + n_windows]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)
