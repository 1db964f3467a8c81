"""Train the toxicity model on a bounded sample of labelled documents and use it to score a corpus."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.frames import union_all
from feedhouse.llm.batches import with_computed_columns
from feedhouse.llm.columns import column, text_of, wrap_rows_in_struct
from feedhouse.llm.toxicity.boosting import BoostedTrees, IsotonicCurve, sigmoid
from feedhouse.llm.toxicity.features import (
    FEATURE_NAMES,
    Lexicon,
    extract_text_features,
)
from feedhouse.llm.toxicity.lexicon import learn_lexicons
from feedhouse.scratch import materialize

_NUM_FOLDS = 5

# Weight of the uncalibrated probability in the score. Breaks ties where the calibration curve is flat.
_TIE_BREAK_WEIGHT = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """All fitted state needed to score a text: the lexicon, trees and calibration curve."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCurve

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        margins = self.trees.margins(extract_text_features(texts, self.lexicon))
        return (1 - _TIE_BREAK_WEIGHT) * self.calibration(
            margins
        ) + _TIE_BREAK_WEIGHT * sigmoid(margins)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_training_rows: int = 40_000,
    lexicon_size: int = 2000,
    trees: int = 60,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on at most `max_training_rows` labelled documents, sampled by ID hash.

    Training features use out-of-fold lexicons, and calibration is fitted on out-of-fold margins. This
    avoids target leakage, so both stages train on inputs representative of unseen texts.

    Label rows with a null or no matching document are ignored. Null text is treated as empty. Rows are
    deduplicated by ID and by text, and marked toxic if any of their labels is toxic. If there are no
    labelled documents, all scores are close to 0. Other columns are ignored.
    """
    label_df = labels.select(
        column(id_column).alias("id"),
        (column(label_column).cast("int") != 0).alias("toxic"),
    )
    deduped_labels = label_df.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = deduped_labels.orderBy(F.xxhash64("id"), "id").limit(
        max_training_rows
    )
    text_df = docs.select(
        column(id_column).alias("id"), text_of(text_column).alias("text")
    )
    labelled_df = (
        text_df.join(F.broadcast(sampled_labels), "id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    hashed_df = labelled_df.withColumn("digest", F.xxhash64("text"))
    sample_df = materialize(
        hashed_df.withColumn("fold", F.pmod("digest", F.lit(_NUM_FOLDS))), "labelled"
    )

    *fold_lexicons, lexicon = learn_lexicons(sample_df, _NUM_FOLDS, lexicon_size)
    features_df = union_all(
        _with_features(sample_df.filter(F.col("fold") == fold), fold_lexicon)
        for fold, fold_lexicon in enumerate(fold_lexicons)
    )
    rows = features_df.drop("text").orderBy("digest").take(max_training_rows)
    values = np.array([row.features for row in rows]).reshape(-1, len(FEATURE_NAMES))
    targets = np.array([row.toxic for row in rows], float)
    folds = np.array([row.fold for row in rows])

    margins = np.zeros(len(rows))
    for held_out in (folds == fold for fold in range(_NUM_FOLDS)):
        fold_model = BoostedTrees.fit(
            values[~held_out], targets[~held_out], trees, depth
        )
        margins[held_out] = fold_model.margins(values[held_out])
    calibration = (
        IsotonicCurve.fit(margins, targets)
        if rows
        else IsotonicCurve(np.zeros(1), np.zeros(1))
    )
    return ToxicityModel(
        lexicon, BoostedTrees.fit(values, targets, trees, depth), calibration
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a `score` column from 0 to 1, computed solely from each row's full text. Requires no shuffle.

    Null text is scored as an empty string, duplicate rows get the same score, and empty input returns
    no rows. An existing `score` column is replaced, and all other columns are preserved.
    """
    return with_computed_columns(
        docs,
        text_of(text_column),
        "score double",
        lambda: lambda texts: [model.scores(texts)],
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the documents that score below `threshold`, with their columns unchanged."""
    return (
        score_toxicity(wrap_rows_in_struct(docs, text_column), model)
        .filter(F.col("score") < threshold)
        .select("row.*")
    )


def _with_features(sample_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    def compute_features(texts: pa.Array) -> list:
        return [list(extract_text_features(texts, lexicon))]

    return with_computed_columns(
        sample_df, F.col("text"), "features array<double>", lambda: compute_features
    )
