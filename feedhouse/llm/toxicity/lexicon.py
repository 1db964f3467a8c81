"""Learn which words predict toxicity from labelled texts."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.batches import split_words, with_computed_columns
from feedhouse.llm.toxicity.features import Lexicon, normalize_words

# Pseudocount, in texts, that smooths a word's toxicity rate towards the base rate.
_SMOOTHING = 4

# Minimum odds ratio for a word to be included in the lexicon.
_MIN_ODDS_RATIO = 5

# A word is significant if the likelihood ratio of its own rate against the base rate reaches this threshold.
_SIGNIFICANT_LIKELIHOOD_RATIO = 20_000


def learn_lexicons(sample_df: DataFrame, n_folds: int, max_words: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by one learned from all folds.

    `sample_df` must have `text`, `toxic` and `fold` columns. Each lexicon has at most `max_words`
    words, and only those are collected to the driver.
    """
    tokenized_df = with_computed_columns(
        sample_df, F.col("text"), "words array<string>", lambda: _distinct_words
    )
    toxic, fold = F.col("toxic"), F.col("fold")
    count_exprs = [
        F.struct(
            F.count_if(toxic & (fold != held_out)).alias("toxic"),
            F.count_if(~toxic & (fold != held_out)).alias("clean"),
        )
        for held_out in range(n_folds + 1)
    ]
    words_df = tokenized_df.select(
        "toxic", "fold", F.explode("words").alias("word")
    ).filter("word != ''")
    word_counts = (
        words_df.groupBy("word")
        .agg(F.array(*count_exprs).alias("views"))
        .filter(F.col("views")[n_folds]["toxic"] > 1)
    )
    fold_counts = word_counts.select("word", F.posexplode("views").alias("view", "n"))

    base_rate = sample_df.agg((F.count_if(toxic) + 1) / (F.count("*") + 2)).first()[0]
    n_toxic = F.col("n.toxic")
    n_clean = F.col("n.clean")

    def compute_llr_term(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (n_toxic + n_clean) / expected_rate)
        ).otherwise(0)

    weight = F.log(
        (n_toxic / base_rate + _SMOOTHING) / (n_clean / (1 - base_rate) + _SMOOTHING)
    )
    log_likelihood_ratio = compute_llr_term(n_toxic, base_rate) + compute_llr_term(
        n_clean, 1 - base_rate
    )
    scored_df = fold_counts.filter(n_toxic > 1).withColumns(
        {"weight": weight, "evidence": log_likelihood_ratio}
    )
    candidates_df = scored_df.filter(F.col("weight") >= math.log(_MIN_ODDS_RATIO))
    rank = F.row_number().over(
        Window.partitionBy("view").orderBy(F.desc("evidence"), "word")
    )
    entries: list[list[tuple]] = [[] for _ in count_exprs]
    for row in (
        candidates_df.withColumn("place", rank)
        .filter(F.col("place") <= max_words)
        .collect()
    ):
        entries[row.view].append(
            (
                row.word,
                row.weight,
                row.evidence >= math.log(_SIGNIFICANT_LIKELIHOOD_RATIO),
            )
        )
    return [Lexicon(*zip(*sorted(fold_entries))) for fold_entries in entries]


def _distinct_words(texts: pa.Array) -> list[pa.Array]:
    words, codes, offsets = split_words(texts)
    encoded = normalize_words(words).dictionary_encode()
    vocab_size = max(1, len(encoded.dictionary))
    pairs = np.sort(
        np.repeat(np.arange(len(texts)) * vocab_size, np.diff(offsets))
        + encoded.indices.to_numpy()[codes]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    list_offsets = pairs.searchsorted(np.arange(len(texts) + 1) * vocab_size).astype(
        np.int32
    )
    return [
        pa.ListArray.from_arrays(
            list_offsets, encoded.dictionary.take(pairs % vocab_size)
        )
    ]
