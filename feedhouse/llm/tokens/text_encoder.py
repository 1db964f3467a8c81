"""Pre-tokenize texts into words, so that each distinct word is encoded only once."""

import json
import os
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedhouse.llm.batches import split_words, get_value_offsets

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Token ids are packed as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE_BYTES)}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

# The config of tokenizers that lowercase text and drop whitespace, as it appears in tokenizer files.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# With that config, Latin-1 letters followed by this punctuation split into a lowercased word and a punctuation run.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = '.,;:!?")#$%&*'
_PLAIN_CHUNK_PATTERN = f"^[{_LETTERS}]*[{_PUNCTUATION}]*$"

# Default size limit for an encoder's cache of words and their ids.
_REMEMBERED_BYTES = 40 << 20

# Distinguishes special tokens from words, since this byte never occurs in valid UTF-8.
_SPECIAL_TOKEN_MARKER = b"\xff"

WordEncoder = Callable[[list[bytes]], Iterable[bytes]]


def read_tokenizer(path: str | Path | None = None) -> str:
    """Return the contents of a tokenizer file, defaulting to `DEFAULT_TOKENIZER` in $TOKENIZER_DIR."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR.")
        path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text("utf-8")


def bytes_to_token(word: bytes) -> str:
    """Convert bytes to their string representation in a byte-level vocabulary."""
    return (
        word.decode()
        if word.isalpha()
        else word.decode("latin-1").translate(_BYTE_TO_UNICODE)
    )


def token_to_bytes(token: str) -> bytes:
    """Convert a byte-level token to raw bytes; the inverse of `bytes_to_token`."""
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


@dataclass(frozen=True)
class ByteLevelBpe:
    """A loaded tokenizer with truncation and padding disabled."""

    tokenizer: Tokenizer
    special_ids: dict[str, int]
    is_wordwise: bool


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> ByteLevelBpe:
    """Load a tokenizer from its JSON definition, rejecting configs that `TextEncoder` would encode incorrectly."""
    config = json.loads(definition)
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        model["type"] != "BPE"
        or model.get("dropout")
        or "ByteLevel" not in str(config["pre_tokenizer"])
    ):
        raise ValueError(
            "Only byte-level BPE tokenizers without dropout are supported."
        )
    if any(
        token[flag]
        for token in added_tokens
        for flag in ("single_word", "lstrip", "rstrip", "normalized")
    ):
        raise ValueError("Added tokens must be matched literally.")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    steps = (config["normalizer"] or {}).get("normalizers"), config[
        "pre_tokenizer"
    ].get("pretokenizers")
    is_wordwise = steps == (_WORDWISE_NORMALIZERS, _WORDWISE_PRE_TOKENIZERS) and all(
        re.fullmatch(r"<\S+>", token["content"]) for token in added_tokens
    )
    return ByteLevelBpe(
        tokenizer,
        {token["content"]: token["id"] for token in added_tokens},
        is_wordwise,
    )


class TextEncoder:
    """Encodes texts using the tokenizer's normalizer and pre-tokenizer, followed by `encode_words`.

    `encode_words` takes distinct non-empty words as bytes, and returns the packed ids of each.
    The encoder keeps no reference to the tokenizer's model.
    """

    def __init__(
        self,
        bpe: ByteLevelBpe,
        encode_words: WordEncoder,
        max_cache_bytes: int | None = None,
    ):
        self._is_wordwise = bpe.is_wordwise
        self._encode_words = encode_words
        self._remembered_bytes = (
            _REMEMBERED_BYTES if max_cache_bytes is None else max_cache_bytes
        )
        self._normalizer = bpe.tokenizer.normalizer
        self._pre_tokenizer = bpe.tokenizer.pre_tokenizer
        longest_first = sorted(bpe.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._words = pa.array(
            [
                *(_SPECIAL_TOKEN_MARKER + token.encode() for token in bpe.special_ids),
                b"",
            ]
        )
        self._ids = pa.array(
            [*(np.array(i, ID_TYPE).tobytes() for i in bpe.special_ids.values()), b""]
        )
        self._fixed = len(self._words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts and the offsets that delimit each text's ids."""
        if self._is_wordwise:
            chunks, codes, offsets = split_words(texts)
            packed = self._encode_chunks(
                chunks, pc.match_substring_regex(chunks, _PLAIN_CHUNK_PATTERN)
            ).take(codes)
        else:
            packed = self._encode_chunks(texts, pa.repeat(False, len(texts)))
            offsets = np.arange(len(texts) + 1)
        token_offsets = get_value_offsets(packed)[offsets] // ID_TYPE.itemsize
        return (
            np.frombuffer(packed.buffers()[2], ID_TYPE, token_offsets[-1]),
            token_offsets,
        )

    def _encode_chunks(self, chunks: pa.Array, is_plain: pa.Array) -> pa.Array:
        """Encode text chunks made of whole words. Plain chunks, the common case, are split with Arrow kernels."""
        plain = pc.if_else(is_plain, chunks, "")
        is_other = pc.invert(is_plain)
        other_words = pa.array(
            map(self._cut, chunks.filter(is_other).to_pylist()), pa.list_(pa.binary())
        )
        words = (
            pc.utf8_lower(pc.ascii_rtrim(plain, _PUNCTUATION)),
            pc.utf8_ltrim(plain, _LETTERS),
            other_words.values,
        )
        ids = self._look_up(
            pa.concat_arrays([part.cast(pa.binary()) for part in words])
        )
        num_chunks = len(chunks)
        plain_ids = pc.binary_join_element_wise(
            ids[:num_chunks], ids[num_chunks : 2 * num_chunks], b""
        )
        other_ids = pc.binary_join(
            pa.ListArray.from_arrays(other_words.offsets, ids[2 * num_chunks :]), b""
        )
        return pc.replace_with_mask(plain_ids, is_other, other_ids)

    def _cut(self, text: str) -> list[bytes]:
        """Split arbitrary text into words and special tokens."""
        words = []
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part)
                    if self._normalizer is not None
                    else part
                )
                words += [
                    token_to_bytes(word)
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of each word, encoding only cache misses."""
        while (
            self._words.nbytes + self._ids.nbytes > self._remembered_bytes
            and len(self._words) > self._fixed
        ):
            # Evict the newest entries, since frequent words tend to be cached early.
            num_retained = max(self._fixed, len(self._words) * 3 // 4)
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )

        dict_encoded = words.dictionary_encode()
        # Look up the large cache in the batch's distinct words, rather than the reverse, to keep the hash table small.
        hits = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        new_ids = pa.array(
            self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices).take(dict_encoded.indices)
