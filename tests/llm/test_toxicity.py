"""Test the toxicity classifier and its components. The insults here are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedhouse.frames import create_local_df
from feedhouse.llm import jobs
from feedhouse.llm.toxicity.boosting import BoostedTrees, IsotonicCurve
from feedhouse.llm.toxicity.classifier import drop_toxic, score_toxicity, train_toxicity
from feedhouse.llm.toxicity.features import (
    FEATURE_NAMES,
    Lexicon,
    extract_text_features,
)
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    generate_random_words,
    make_numbered_corpus,
    with_extra_columns,
)
from tests.support import to_multiset

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_extracts_expected_feature_values():
    texts = [
        "",
        "thank you",
        "IDIOT!! You snarf, st*pid l0ser",
        "moron one two three you",
        "stuuupid i.d.i.o.t h2o",
    ]
    feature_matrix = extract_text_features(
        pa.array(texts), Lexicon(("snarf",), (2.0,), (True,))
    )
    features = dict(zip(FEATURE_NAMES, feature_matrix.T.tolist()))
    assert not feature_matrix[0].any()
    assert features["abusive_count"] == [0, 0, 3, 1, 2]
    assert features["learned_weight"] == [0, 0, 2, 0, 0]
    assert features["addressed_share"] == [0, 0, 1, 0, 0]
    assert features["second_person_density"] == [0, 0.5, 0.2, 0.2, 0]
    rates = [
        features[name][2]
        for name in (
            "capitals_rate",
            "exclamation_rate",
            "punctuation_rate",
            "obfuscation_rate",
        )
    ]
    assert rates == pytest.approx([0.2, 0.4, 0.6, 0.4])


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = BoostedTrees.fit(features[:2000], labels[:2000].astype(float), 40, 3)
    assert np.mean((model.margins(features[2000:]) > 0) == labels[2000:]) > 0.97


def test_isotonic_calibration_pools_adjacent_violators_and_ties():
    curve = IsotonicCurve.fit(
        np.array([1.0, 2, 3, 4, 4, 4, 4, 5]), np.array([0.0, 1, 0, 1, 1, 0, 1, 1])
    )
    assert curve(np.array([0, 1, 1.5, 2, 3, 4, 5, 9])).tolist() == [
        0,
        0,
        0.25,
        0.5,
        0.5,
        0.75,
        1,
        1,
    ]


def test_learns_new_toxic_term_despite_edge_case_rows(spark):
    rng = random.Random(2)
    vocabulary = generate_random_words(rng, 50)
    texts = [
        " ".join(
            rng.choices(vocabulary, k=rng.randrange(5, 40)) + ["snarf"] * (i % 5 == 0)
        )
        for i in range(300)
    ]
    train_rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "no id"),
        (301, None),
        (302, ""),
    ]
    label_rows = [
        *((i, int(i % 5 == 0)) for i in range(303)),
        (0, 0),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    labels = with_extra_columns(
        create_local_df(spark, label_rows, LABEL_SCHEMA), "text", "id"
    )
    model = train_toxicity(
        with_extra_columns(make_corpus(spark, train_rows), "toxic", "fold"),
        labels,
        max_training_rows=250,
    )

    long_text = " ".join(rng.choices(vocabulary, k=900_000))
    test_rows = [
        (1, "Snarf!"),
        (1, "Snarf!"),
        (2, long_text + " snarf" * 90_000),
        (3, long_text),
        (4, ""),
        (None, None),
    ]
    docs = with_extra_columns(make_corpus(spark, test_rows), "score", "row")
    assert to_multiset(drop_toxic(docs, model)) == to_multiset(
        docs.filter("doc_id > 2 OR doc_id IS NULL")
    )
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_scores_are_near_zero_without_training_labels(spark):
    docs = make_numbered_corpus(spark, ["you idiot", None])
    model = train_toxicity(docs, create_local_df(spark, [], LABEL_SCHEMA))
    assert all(0 <= row.score < 0.01 for row in score_toxicity(docs, model).collect())


def test_job_is_accurate_and_calibrated_on_held_out_labels(spark, data_dir):
    predictions = collect_by_id(jobs.toxicity_scores(spark, str(data_dir / "sf0.1")))
    assert all(
        row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        for i, row in predictions.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions.values()
    )

    labels = pq.read_table(data_dir / "sf0.1/labels.parquet").to_pylist()
    held_out = [
        (predictions[row["doc_id"]].score, row["toxic"])
        for row in labels
        if predictions[row["doc_id"]].held_out
    ]
    scores, true_labels = np.array(held_out).T
    assert (
        np.mean(scores[true_labels == 1] >= 0.5) > 0.8
        and np.mean(scores[true_labels == 0] >= 0.5) < 0.02
    )
    assert scores.mean() == pytest.approx(true_labels.mean(), abs=0.02)
