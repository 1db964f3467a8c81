"""Pipeline that cleans and tokenises raw documents. Each stage consumes the previous stage's output.

    python corpus_pipeline.py TABLES OUTPUT

`TABLES` is a directory containing `documents`, `labels` and `benchmark`; see `feedhouse.llm.jobs`.
Every stage processes text without truncation and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.columns import get_unique_column_name
from feedhouse.llm.decontamination import drop_contaminated
from feedhouse.llm.jaccard.join import drop_near_duplicates
from feedhouse.llm.jobs import get_surrogate_secret, train_snapshot_toxicity_model
from feedhouse.llm.pii.replacement import replace_personal_data
from feedhouse.llm.tokens.bpe import encode_texts
from feedhouse.llm.toxicity.classifier import drop_toxic
from feedhouse.scratch import materialize
from feedhouse.session import session_builder
from feedhouse.storage.snapshot import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.5, using a model trained on the labels in `sf_dir`.

    Null text is scored as an empty string. Duplicate rows are kept or dropped together. Columns are unchanged.
    """
    return drop_toxic(docs, train_snapshot_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by word 5-gram Jaccard similarity (threshold 0.8), keeping the lowest id per connected component.

    Rows with no words or a null id are always kept; other duplicate rows are kept once. Columns are unchanged.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark.

    Rows with null or empty text are kept. Duplicate rows are kept or dropped together. Columns are unchanged.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars` where the text changed.

    No rows are dropped. Null, empty and PII-free text is unchanged, as are all other columns.
    """
    entities_column = get_unique_column_name(docs, "entities")
    pseudonymised_df = replace_personal_data(
        docs, get_surrogate_secret(spark), entities_column=entities_column
    )
    if "n_chars" in docs.columns:
        text_length = F.when(F.size(entities_column) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        pseudonymised_df = pseudonymised_df.withColumn("n_chars", text_length)
    return pseudonymised_df.drop(entities_column)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens`, `ids_sha256` and `decoded_sha256` (the hash of the decoded text).

    No rows are dropped. Null or empty text yields no token ids. Existing columns with these names are overwritten.
    """
    decoded_column = get_unique_column_name(docs, "decoded")
    encoded_df = encode_texts(docs, decoded_column=decoded_column)
    return encoded_df.withColumn("decoded_sha256", F.sha2(decoded_column, 256)).drop(
        decoded_column
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", pseudonymise),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result as Parquet to shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and tokenise a corpus.")
    parser.add_argument(
        "tables", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args()
    run(session_builder().getOrCreate(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
