"""BPE encoding and decoding of a text column. Neither requires a shuffle."""

import hashlib
import json
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedhouse.functions.sqltext import quote
from feedhouse.llm.batches import lengths_to_offsets, with_computed_columns
from feedhouse.llm.columns import column, text_of
from feedhouse.llm.tokens.text_encoder import (
    TextEncoder,
    load_tokenizer,
    read_tokenizer,
    token_to_bytes,
)
from feedhouse.llm.tokens.trie import trie_encoder

# Keep the word cache small: encoding a rare word with the trie is faster than looking it up in a large cache.
_FREQUENT_WORD_BYTES = 8 << 20


def encode_texts(
    docs: DataFrame,
    tokenizer: str | Path | None = None,
    *,
    text_column: str = "text",
    decoded_column: str | None = None,
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `ids_sha256` (the hash of the ids as little-endian 32-bit integers).

    The ids match the tokenizers library's output for this tokenizer file, without added special tokens,
    truncation or padding. If set, `decoded_column` receives the output of `decode_ids` in the same pass.

    Null texts are treated as empty and produce no ids. Texts and words of any length are encoded in full.
    Rows are encoded independently, including duplicates, and empty input returns no rows. Existing
    columns with the output names are replaced; all other columns are preserved.
    """
    definition = read_tokenizer(tokenizer)
    sc = docs.sparkSession.sparkContext
    # Tasks on a worker share the broadcast encoder and its word cache. Both are released when it moves to other work.
    encoder = sc.broadcast(_build_text_encoder(definition))
    vocabulary = sc.broadcast(_load_vocabulary(definition)) if decoded_column else None

    def encode_batch(texts: pa.Array) -> list:
        ids, offsets = encoder.value.encode(texts)
        id_lists = pa.ListArray.from_arrays(offsets, ids.view(np.int32))
        digests = [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ]
        results = [id_lists, np.diff(offsets), digests]
        return (
            [*results, _decode_batch(id_lists, vocabulary.value)]
            if decoded_column
            else results
        )

    result_schema = "token_ids array<int>, n_tokens bigint, ids_sha256 string"
    if decoded_column:
        result_schema += f", {quote(decoded_column)} string"
    return with_computed_columns(
        docs, text_of(text_column), result_schema, lambda: encode_batch
    )


def decode_ids(
    df: DataFrame, tokenizer: str | Path | None = None, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add `decoded`, the text that the tokenizers library decodes the ids to, including special tokens.

    A tokenizer with a byte-level decoder reconstructs the text; one without a decoder joins its tokens
    with spaces. Null lists, null ids and unknown ids produce no text.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(
        _load_vocabulary(read_tokenizer(tokenizer))
    )
    ids = column(ids_column).cast("array<bigint>")
    return with_computed_columns(
        df,
        ids,
        "decoded string",
        lambda: lambda batch: [_decode_batch(batch, vocabulary.value)],
    )


def _build_text_encoder(definition: str) -> TextEncoder:
    """Build an encoder backed by a few compact arrays, so workers do not need to load the tokenizer file."""
    return TextEncoder(
        load_tokenizer(definition),
        trie_encoder(definition).encode_words,
        _FREQUENT_WORD_BYTES,
    )


def _decode_batch(id_lists: pa.ListArray, vocabulary: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    tokens = vocabulary.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary))))
    if tokens.null_count:
        tokens, offsets = (
            tokens.drop_null(),
            lengths_to_offsets(tokens.is_valid().to_numpy(False))[offsets],
        )
    grouped = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
    if vocabulary.type == pa.string():
        return pc.binary_join(grouped, " ")
    return pa.array(
        [
            text.decode(errors="replace")
            for text in pc.binary_join(grouped, b"").to_pylist()
        ],
        pa.string(),
    )


@lru_cache(maxsize=1)
def _load_vocabulary(definition: str) -> pa.Array:
    """Return the tokens indexed by id: bytes for a byte-level decoder, or token strings if there is no decoder."""
    config = json.loads(definition)
    decoder = config["decoder"] and config["decoder"]["type"]
    if decoder not in (None, "ByteLevel"):
        raise ValueError(f"The decoder {decoder} is not supported.")
    tokens = {
        i: token_to_bytes(token) if decoder else token
        for token, i in config["model"]["vocab"].items()
    }
    tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
    return pa.array(
        map(tokens.get, range(max(tokens) + 1)), pa.binary() if decoder else pa.string()
    )
