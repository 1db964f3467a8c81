"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from feedhouse.frames import create_local_df
from feedhouse.llm import jobs
from feedhouse.llm.jaccard import sieve
from feedhouse.llm.jaccard.components import connected_components
from feedhouse.llm.jaccard.divide_skip import InvertedIndex, merge_skip
from feedhouse.llm.jaccard.join import drop_near_duplicates, jaccard_components
from feedhouse.llm.jaccard.similarity import Similarity
from feedhouse.llm.jaccard.tiles import search_spanning_links
from feedhouse.scratch import materialize
from feedhouse.storage.snapshot import read_table
from tests.llm.support import (
    make_corpus,
    generate_random_words,
    make_numbered_corpus,
    with_extra_columns,
)
from tests.support import to_multiset

WEIGHTED_LISTS = st.lists(
    st.tuples(st.sets(st.integers(0, 19), min_size=1), st.integers(1, 4)), min_size=1
)


def brute_force_pairs(
    rows: list[tuple], width: int = 5, threshold: str = "0.8"
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(bool(words), len(words) - width + 1))
            }
        )
    groups = [{i} for i in range(len(rows))]
    link_counts = Counter()
    min_similarity = Fraction(threshold)
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if (overlap := len(left & right)) and overlap >= min_similarity * (
                len(left) + len(right) - overlap
            ):
                link_counts.update([i, j])
                for member in (merged := groups[i] | groups[j]):
                    groups[member] = merged
    component_ids = [
        min((rows[m][0] for m in group if rows[m][0] is not None), default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingle_sets[i]), component_ids[i], link_counts[i])
        for i, row in enumerate(rows)
    ]


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate synthetic documents: edited copies, sliding windows, filled-in templates and shared boilerplate."""
    rng, texts = random.Random(seed), []
    for length, num_copies in ((20, 15), (66, 40), (130, 90)):
        original = generate_random_words(rng, length)
        for _ in range(num_copies):
            words = original[
                : rng.choice([length, length, rng.randint(length * 3 // 4, length)])
            ]
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(
                    ["x", "y", *generate_random_words(rng, 1)]
                )
            texts.append(words)
    sequence = generate_random_words(rng, 400)
    template = generate_random_words(rng, 40)
    boilerplate = generate_random_words(rng, 30)
    texts += [sequence[start : start + 80] for start in range(0, 320, 7)]
    texts += [
        template + generate_random_words(rng, num_words)
        for num_words in (0, 1, 1, 1, 4, 4, 7, 7, 9, 10)
    ]
    texts += [
        boilerplate + generate_random_words(rng, num_words)
        for num_words in (5, 5, 20, 20, 60)
    ]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@hypothesis_settings(deadline=None, database=None)
@given(WEIGHTED_LISTS, st.integers(1, 12), st.integers(0, 10))
def test_merge_skip_and_index_search_match_brute_force(
    posting_lists, min_overlap, start
):
    totals = sum(
        (Counter(dict.fromkeys(records, weight)) for records, weight in posting_lists),
        Counter(),
    )
    expected = sorted(item for item in totals.items() if item[1] >= min_overlap)
    weights = [weight for _, weight in posting_lists]
    assert (
        list(
            merge_skip(
                [sorted(records) for records, _ in posting_lists], weights, min_overlap
            )
        )
        == expected
    )

    postings = np.array(
        [
            (list_id, record)
            for list_id, (records, _) in enumerate(posting_lists)
            for record in records
        ]
    )
    matches = InvertedIndex(*postings.T, 20).search(
        np.arange(len(posting_lists)), np.array(weights), min_overlap, range(start, 18)
    )
    assert list(zip(*matches)) == [item for item in expected if start <= item[0] < 18]


@pytest.mark.parametrize(
    ("width", "threshold", "block_entries"),
    [(5, "0.8", 30_000), (5, "0.8", 300), (2, "0.35", 1000), (3, "1", 500)],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, width, threshold, block_entries
):
    monkeypatch.setattr(sieve, "_BUCKET_SHINGLES", block_entries)
    rows = generate_near_duplicates(block_entries)
    options = {
        "width": width,
        "threshold": float(threshold),
        "block_entries": block_entries,
    }
    assert to_multiset(
        jaccard_components(make_corpus(spark, rows), **options)
    ) == to_multiset(brute_force_pairs(rows, width, threshold))


@pytest.mark.parametrize(
    ("width", "threshold", "block_entries"), [(5, "0.8", 200), (2, "0.6", 500)]
)
def test_components_match_brute_force_without_link_counts(
    spark, width, threshold, block_entries
):
    rows = generate_near_duplicates(block_entries)
    options = {
        "width": width,
        "threshold": float(threshold),
        "block_entries": block_entries,
    }
    expected = [
        (*row[:3], row[3] > 0) for row in brute_force_pairs(rows, width, threshold)
    ]
    assert to_multiset(
        jaccard_components(make_corpus(spark, rows), count_links=False, **options)
    ) == to_multiset(expected)


def test_spanning_search_connects_large_cluster_with_few_links(spark):
    num_nodes, num_passages = 600, 30

    def build_list_entries(node: int) -> list[tuple]:
        return [
            (passage, int(passage == 0), 10)
            for passage in range(num_passages)
            if passage != node % num_passages
        ]

    entry_type = "struct<list_id: bigint, leader: bigint, weight: bigint>"
    schema = f"node bigint, size bigint, documents bigint, lists array<{entry_type}>"
    records = create_local_df(
        spark,
        [
            (node, 10 * num_passages, 1, build_list_entries(node))
            for node in range(num_nodes)
        ],
        schema,
    )
    links = materialize(
        search_spanning_links(records, Similarity.of(0.8), 200), "links"
    )
    assert dict(
        connected_components(links.select("node", "root")).collect()
    ) == dict.fromkeys(range(1, num_nodes), 0)
    assert sum(row.linked for row in links.collect()) < num_nodes * (num_nodes - 1) / 5


def test_handles_edge_case_rows(spark):
    long_doc_words = generate_random_words(random.Random(1), 200_000)
    rows = [
        *enumerate([None, None, "", " \t\n", "a b", " A\x0bB\r", "É", "é", "a b"]),
        (10, "1 2 3 4 5 6 7 8"),
        (11, "1 2 3 4 5 6 7 8 9"),
        (11, "1 2 3 4 5 6 7 8 9"),
        (11, "another text under a used id"),
        (None, "1 2 3 4 5 6 7 8 9 10"),
        (None, "alone without an id"),
        (-5, " ".join(long_doc_words)),
        (2**62, " ".join(long_doc_words[20_000:])),
        (14, " ".join(long_doc_words[:100_000])),
    ]
    docs = with_extra_columns(
        make_corpus(spark, rows), "size", "fingerprint", "n_links", "component_id"
    )
    assert to_multiset(jaccard_components(docs)) == to_multiset(brute_force_pairs(rows))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_numbered_corpus(spark, [])).collect() == []


def test_deduplication_keeps_one_document_per_component(spark):
    text = " ".join(generate_random_words(random.Random(2), 50))
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (5, "other"),
        (6, None),
        (7, None),
        (None, text),
    ]
    docs = with_extra_columns(make_corpus(spark, rows), "_id", "first_rows", "n_links")
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_docs.collect()) == Counter(
        [3, 5, 6, 7, None]
    )


def test_long_shuffled_path_forms_one_component(spark):
    nodes = random.Random(3).sample(range(200), 200)
    edges = create_local_df(
        spark,
        [*zip(nodes, nodes[1:]), (500, 501), (501, 500), (600, 600)],
        "a bigint, b bigint",
    )
    assert dict(connected_components(edges).collect()) == dict.fromkeys(
        range(1, 200), 0
    ) | {501: 500}


def test_job_matches_brute_force_on_sample_corpus(spark, data_dir):
    snapshot = str(data_dir / "sf0.01")
    rows = read_table(spark, snapshot, "documents").select("doc_id", "text").collect()
    assert to_multiset(jobs.near_duplicate_groups(spark, snapshot)) == to_multiset(
        brute_force_pairs(rows)
    )
