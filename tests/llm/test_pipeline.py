"""Test the corpus pipeline per stage and end to end. The injected test documents are synthetic."""

import random

import pyarrow.parquet as pq

import corpus_pipeline
from feedhouse.frames import create_local_df
from feedhouse.scratch import materialize
from tests.llm.support import collect_by_id, generate_random_words, with_extra_columns
from tests.support import to_multiset

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_affects_only_target_rows_and_preserves_edge_cases(spark, tables):
    rng = random.Random(1)
    original, pii_prefix, long_text = (
        " ".join(generate_random_words(rng, size)) for size in (100, 100, 30_000)
    )
    texts = {
        1: original,
        2: "you stupid idiot and worthless moron " * 3 + pii_prefix[:300],
        3: original + " more",
        4: max(
            pq.read_table(f"{tables}/benchmark.parquet")["text"].to_pylist(),
            key=lambda text: text.count(" the "),
        ),
        5: pii_prefix + " 10.0.0.1",
        6: None,
        7: "",
        8: long_text,
        None: "a text without an id",
    }
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in texts.items()
    ]
    docs = with_extra_columns(
        create_local_df(spark, [rows[0], *rows], DOCUMENT_SCHEMA),
        "score",
        "entities",
        "decoded",
        "contaminated",
    )
    remaining_ids = [1, *texts]
    dropped_ids_by_stage = {
        "toxicity": [2],
        "near_duplicates": [1, 3],
        "decontamination": [4],
        "pii": [],
        "bpe": [],
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == list(dropped_ids_by_stage)

    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = materialize(stage(spark, docs, tables), name)
        for doc_id in dropped_ids_by_stage[name]:
            remaining_ids.remove(doc_id)
        assert to_multiset(docs.select("doc_id")) == to_multiset(
            (doc_id,) for doc_id in remaining_ids
        ), name
        assert docs.dtypes[: len(input_docs.columns)] == input_docs.dtypes and (
            name == "bpe" or docs.dtypes == input_docs.dtypes
        )

    rows_by_id = collect_by_id(docs)
    assert all(
        row.text == texts[doc_id] for doc_id, row in rows_by_id.items() if doc_id != 5
    )
    assert (
        rows_by_id[5].text.startswith(pii_prefix)
        and "10.0.0.1" not in rows_by_id[5].text
    )
    assert (
        rows_by_id[5].n_chars == len(rows_by_id[5].text)
        and rows_by_id[5].entities == "clutter"
    )
    assert (
        rows_by_id[6].token_ids == rows_by_id[7].token_ids == []
        and rows_by_id[8].n_tokens > 30_000
    )


def test_each_stage_handles_empty_input(spark, data_dir):
    docs = create_local_df(spark, [], DOCUMENT_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(data_dir / "sf0.001")).collect() == []


def test_pipeline_retains_most_documents_and_removes_duplicates(
    spark, tables, sample_texts
):
    rows_by_id = collect_by_id(
        corpus_pipeline.run(spark, tables).select("doc_id", "text", "n_tokens")
    )
    assert 0.6 * len(sample_texts) < len(rows_by_id) < len(set(sample_texts.values()))
    assert len({row.text for row in rows_by_id.values()}) == len(rows_by_id) and all(
        row.n_tokens for row in rows_by_id.values()
    )
