"""Test the trie encoder and the token store against the tokenizers library."""

import cProfile
import hashlib
import json
import os
import pickle
import random
import struct
import zlib
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedhouse.frames import create_local_df
from feedhouse.llm import jobs
from feedhouse.llm.tokens import text_encoder
from feedhouse.llm.tokens.bpe import decode_ids, encode_texts
from feedhouse.llm.tokens.store import read_tokens, write_tokens
from feedhouse.llm.tokens.text_encoder import (
    TextEncoder,
    load_tokenizer,
    read_tokenizer,
    bytes_to_token,
    token_to_bytes,
)
from feedhouse.llm.tokens.trie import trie_encoder
from tests.llm.support import make_corpus, make_numbered_corpus, with_extra_columns
from tests.support import to_multiset, settings

EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "Hello, World!! It's 2024 (we'll see)... naïve ÉCOLE, Straße; ÿ µ ª",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>, <|endof",
    "é J̌ ΟΔΟΣ İstanbul ǅ Å ≠ 한",
    "no break line\x85next\x1cfile\x00null​zero﻿",
    "日本語のテキスト \U0001f469‍\U0001f4bb ١٢٣ ½ \U0010ffff",
    "''s ,'t 'LL .,. end.'d",
    "a" * 5001 + " " + "ab" * 3000,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def sample_ids(library, sample_texts) -> dict[int, list[int]]:
    return {
        doc_id: encode_ids(library, text)
        for doc_id, text in sorted(sample_texts.items())
    }


def encode_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def pack_reference_ids(tokenizer_file: Path, words: list[bytes]) -> list[bytes]:
    model = load_tokenizer(read_tokenizer(tokenizer_file)).tokenizer.model
    return [
        pack_ids([token.id for token in model.tokenize(bytes_to_token(word))])
        for word in words
    ]


def assert_encodes_like_library(
    encoder: TextEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        encode_ids(tokenizer, t) for t in texts
    ]


def test_trie_bpe_merges_match_library(tokenizer_file):
    tokenizer_json = read_tokenizer(tokenizer_file)
    rng = random.Random(1)
    tokens = [
        token_to_bytes(token.removesuffix("</w>"))
        for token in json.loads(tokenizer_json)["model"]["vocab"]
    ]
    words = {*tokens, *(b"".join(rng.choices(tokens, k=3)) for _ in range(5000))}
    words = list(
        words
        | {
            bytes(letters)
            for size in range(1, 8)
            for letters in product(b"a.o", repeat=size)
        }
    )
    model = load_tokenizer(tokenizer_json).tokenizer.model
    expected = [
        pack_ids([token.id for token in model.tokenize(bytes_to_token(word))])
        for word in words
    ]
    assert trie_encoder(tokenizer_json).encode_words(words) == expected


def test_unseen_words_need_few_python_calls_and_do_not_grow_encoder_state(
    tokenizer_file,
):
    encoder = trie_encoder(read_tokenizer(tokenizer_file))
    rng = random.Random(2)
    words = list(
        {bytes(rng.choices(b"abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(70_000)}
    )
    initial_size = len(pickle.dumps(encoder))
    with cProfile.Profile() as profile:
        encoded_words = encoder.encode_words(words)
    assert sum(entry.callcount for entry in profile.getstats()) < 5 * len(words)
    assert len(pickle.dumps(encoder)) == initial_size
    assert encoded_words == pack_reference_ids(tokenizer_file, words)


@pytest.mark.parametrize("count", [0, 1, 30, 600])
def test_long_word_merges_match_library_across_batch_sizes(tokenizer_file, count):
    rng = random.Random(count)
    fragments = [
        b"a",
        b"aaaaaaa",
        b"the",
        b"ing",
        b"=====",
        b".",
        b"\x00",
        "語".encode(),
    ]
    words = list(
        {
            b"".join(rng.choices(fragments, k=rng.randrange(1, 120)))
            for _ in range(count)
        }
    )
    assert trie_encoder(read_tokenizer(tokenizer_file)).encode_words(
        words
    ) == pack_reference_ids(tokenizer_file, words)


def test_arbitrary_text_encoding_matches_library_with_small_cache(
    tokenizer_file, monkeypatch
):
    monkeypatch.setattr(text_encoder, "_REMEMBERED_BYTES", 300)
    bpe = load_tokenizer(tokenizer_json := read_tokenizer(tokenizer_file))
    encoder = TextEncoder(bpe, trie_encoder(tokenizer_json).encode_words)
    assert_encodes_like_library(
        encoder, bpe.tokenizer, [f"{c} A{c} {c}. b,{c}" for c in map(chr, range(0x400))]
    )

    @hypothesis_settings(deadline=None, database=None)
    @given(st.lists(st.text() | st.text("aÉ'st .,\n1́"), min_size=1))
    def check_encoding(texts):
        assert_encodes_like_library(encoder, bpe.tokenizer, texts)

    check_encoding()


def test_edge_case_encoding_and_decoding_match_library(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (50, "twice"),
        (50, "twice"),
        (51, "many words, " * 30_000),
    ]
    docs = with_extra_columns(
        make_corpus(spark, rows), "token_ids", "n_tokens", "decoded"
    )
    decoded_rows = decode_ids(
        encode_texts(docs, tokenizer_file, decoded_column="at_once"), tokenizer_file
    ).collect()
    assert to_multiset(row[:2] for row in decoded_rows) == to_multiset(rows)
    for row in decoded_rows:
        ids = encode_ids(tokenizer, row.text)
        assert (row.token_ids, row.n_tokens, row["a.b c"]) == (ids, len(ids), "clutter")
        assert (
            row.decoded
            == row.at_once
            == tokenizer.decode(ids, skip_special_tokens=False)
        )
    assert encode_texts(docs.limit(0), tokenizer_file).collect() == []


def test_decoding_skips_null_and_out_of_vocabulary_ids(spark, library):
    df = create_local_df(
        spark, [(None,), ([],), ([None, 320, -1, 10**6, 321],)], "token_ids array<int>"
    )
    assert to_multiset(decode_ids(df).select("decoded")) == to_multiset(
        [("",), ("",), (library.decode([320, 321]),)]
    )


def test_encoding_job_digests_match_library(spark, tables, library, sample_ids):
    def compute_digests(ids: list[int]) -> list[str]:
        decoded = library.decode(ids, skip_special_tokens=False)
        return [
            hashlib.sha256(content).hexdigest()
            for content in (pack_ids(ids), decoded.encode())
        ]

    expected = [
        (doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in sample_ids.items()
    ]
    assert to_multiset(jobs.encoding_report(spark, tables)) == to_multiset(expected)


def test_token_store_job_lists_library_ids_in_order_across_files(
    spark, tables, sample_ids
):
    ids_with_eos = {doc_id: [*ids, 1] for doc_id, ids in sample_ids.items()}
    offsets = accumulate(map(len, ids_with_eos.values()), initial=0)
    expected = [
        (i, start, len(ids), zlib.crc32(pack_ids(ids)))
        for (i, ids), start in zip(ids_with_eos.items(), offsets)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert to_multiset(jobs.token_store_listing(spark, tables)) == to_multiset(
            expected
        )


def test_token_store_round_trips_edge_case_rows(spark, tmp_path, library):
    rows = [
        (None, "no id"),
        (-7, None),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
        (51, "w " * 200_000),
    ]
    docs = with_extra_columns(
        make_corpus(spark, reversed(rows)), "tie", "file", "start"
    )
    store_dir = str(tmp_path / "a store")
    write_tokens(docs, store_dir, end_id=70_000)
    stored_rows = sorted(
        read_tokens(spark, store_dir).collect(), key=lambda row: row.start
    )
    assert [(row.doc_id, row.token_ids) for row in stored_rows] == [
        (i, [*encode_ids(library, t), 70_000]) for i, t in rows
    ]
    assert to_multiset(
        read_tokens(spark, store_dir, "doc_id IN (2, 4)")
    ) == to_multiset([stored_rows[4], stored_rows[6]])
    with pytest.raises(FileExistsError):
        write_tokens(docs, store_dir, end_id=1)

    write_tokens(docs.limit(0), str(tmp_path / "empty"), end_id=1)
    assert read_tokens(spark, str(tmp_path / "empty")).collect() == []


def test_dictionary_compresses_short_documents_and_is_validated_on_read(
    spark, tmp_path
):
    texts = [
        f"Dear customer, parcel {i} has left our depot and should reach you within days."
        for i in range(800)
    ]
    store_dir = tmp_path / "store"
    write_tokens(make_numbered_corpus(spark, texts), str(store_dir), end_id=1)
    files = list(store_dir.glob("frames/*.bin"))
    # Simulate a partial file left by a task attempt on a lost executor.
    (store_dir / "frames/part-00000000-lost.bin").write_bytes(b"half written")
    num_tokens = sum(
        row.n_tokens for row in read_tokens(spark, str(store_dir)).collect()
    )
    assert sum(file.stat().st_size for file in files) < 0.9 * 2 * num_tokens

    files[0].write_bytes(bytes(32) + files[0].read_bytes()[32:])
    with pytest.raises(Exception, match="another dictionary"):
        read_tokens(spark, str(store_dir)).collect()
