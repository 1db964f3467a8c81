"""Tests that compare the decontamination automaton with a brute-force n-gram search."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from feedhouse.frames import create_local_df
from feedhouse.llm import jobs
from feedhouse.llm.decontamination import drop_contaminated, find_benchmark_passages
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    generate_random_words,
    make_numbered_corpus,
    with_extra_columns,
)
from tests.support import to_multiset

ITEM_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def make_reference_search(items: list[tuple], window: int = 13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(bool(words), len(words) - window + 1)):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))

    def search(text: str | None) -> tuple:
        words = reference_tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        return (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_item_ids - {None})),
            bool(matched_positions) and 20 * len(matched_positions) >= len(words),
        )

    return search


def summarize_row(row) -> tuple:
    return row.n_words, row.n_hit, row.item_ids, row.contaminated


@pytest.mark.parametrize("automaton_bytes", [400_000, 200])
def test_detected_passages_match_reference(spark, automaton_bytes):
    rng = random.Random(1)

    def generate_text(word_count: int) -> str:
        words = ["a", "A", "ab", "b", "é", "É", "7", "\U0001f4e6"]
        separators = [" ", ", ", "\n", "_", "\x00"]
        return "".join(
            rng.choice(separators) + rng.choice(words) for _ in range(word_count)
        )

    items = [
        (item_id, generate_text(rng.choice([0, 2, 3, 4, 9]))) for item_id in range(30)
    ]
    texts = [generate_text(rng.randrange(40)) for _ in range(300)]
    benchmark_df = create_local_df(spark, items, ITEM_SCHEMA)
    reference_search = make_reference_search(items, 4)
    results = collect_by_id(
        find_benchmark_passages(
            make_numbered_corpus(spark, texts),
            benchmark_df,
            window=4,
            automaton_bytes=automaton_bytes,
        )
    )
    for doc_id, text in enumerate(texts):
        assert summarize_row(results[doc_id]) == reference_search(text)
        for span in results[doc_id].spans:
            assert (
                reference_tokenize(text[span.start : span.end])
                == reference_tokenize(text)[span.first_word : span.end_word]
            )


@pytest.mark.parametrize("window", [1, 2, 6, 13])
def test_detection_matches_reference_for_every_item_slice(spark, window):
    words = generate_random_words(random.Random(3), 33)
    items = [
        (1, " ".join(words)),
        (2, " ".join(words[3:20])),
        (3, " ".join(words[7:14])),
    ]
    passages = [
        " ".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    ]
    texts = passages + [f"before {passage} after" for passage in passages]
    results = find_benchmark_passages(
        make_numbered_corpus(spark, texts),
        create_local_df(spark, items, ITEM_SCHEMA),
        window=window,
    ).collect()
    reference_search = make_reference_search(items, window)
    assert len(results) == len(texts) and all(
        summarize_row(row) == reference_search(row.text) for row in results
    )


def test_question_and_answer_spans_index_into_original_text(spark):
    items = [("q1", "What is two plus two?", "It is four.")]
    benchmark_df = create_local_df(spark, items, "item_id string, q string, a string")
    text = "\U0001f4e6 Größe:  WHAT is two... plus two -- well, it\nis four!"
    (row,) = find_benchmark_passages(
        make_numbered_corpus(spark, [text]), benchmark_df, item_texts=["q", "a"]
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT is two... plus two",
        "it\nis four",
    ]
    assert row.item_ids == ["q1"]


def test_handles_edge_cases_and_five_percent_threshold(spark):
    passage = " ".join(generate_random_words(random.Random(2), 13))
    items = [
        (10, passage),
        (10, passage),
        (9, passage),
        (None, "nameless item"),
        (3, None),
        (4, "?!"),
    ]
    texts = [
        None,
        "",
        "...",
        passage + " x" * 247,
        passage + " x" * 248,
        "x " * 3_000_000 + passage,
        "Nameless item",
    ]
    rows = [*enumerate(texts), (None, passage), (None, passage)]
    docs_df = with_extra_columns(
        make_corpus(spark, rows), "spans", "item_ids", "contaminated", "row"
    )
    benchmark_df = with_extra_columns(create_local_df(spark, items, ITEM_SCHEMA), "col")
    reference_search = make_reference_search(items)

    results = find_benchmark_passages(docs_df, benchmark_df).collect()
    assert len(results) == len(rows) and all(
        summarize_row(row) == reference_search(row.text) for row in results
    )
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        docs_df.filter("doc_id IN (0, 1, 2, 4, 5)")
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
    assert drop_contaminated(docs_df.limit(0), benchmark_df).collect() == []


def test_contamination_report_matches_reference(spark, tables, sample_texts):
    reference_search = make_reference_search(
        [
            tuple(row.values())
            for row in pq.read_table(f"{tables}/benchmark.parquet").to_pylist()
        ]
    )
    expected = []
    for doc_id, text in sample_texts.items():
        n_words, n_hit, item_ids, contaminated = reference_search(text)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, contaminated))
    assert any(row[-1] for row in expected)
    assert to_multiset(
        jobs.contamination_report(spark, tables).drop("spans")
    ) == to_multiset(expected)
