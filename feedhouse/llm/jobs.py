"""Jobs that run each operator on a directory of tables, as `job(spark, snapshot) -> DataFrame`.

The tables are `documents` (doc_id, text, ...), `labels` (doc_id, toxic), `benchmark` (item_id, text),
`embeddings` (vec_id, embedding) and `conversations` (conv_id, turn, role, text). Jobs report counts
and digests that can be compared between runs; any output files go to scratch space.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.chat.template import format_conversations, summarize_conversations
from feedhouse.llm.chat.trees import select_top_branches, turns_to_messages
from feedhouse.llm.decontamination import find_benchmark_passages
from feedhouse.llm.jaccard.join import jaccard_components
from feedhouse.llm.neighbours import find_nearest_neighbours
from feedhouse.llm.pii.replacement import replace_personal_data
from feedhouse.llm.secret_scan import (
    NOVEL_KIND,
    SECRET_PATTERNS,
    find_common_identifiers,
    find_secrets,
)
from feedhouse.llm.sharding import plan_shards, write_shards
from feedhouse.llm.tokens.bpe import encode_texts
from feedhouse.llm.tokens.store import read_tokens, write_tokens
from feedhouse.llm.toxicity.classifier import (
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from feedhouse.scratch import new_scratch_path
from feedhouse.storage.snapshot import read_table

# Spark config that holds the HMAC key for surrogates. Spark redacts configs with "secret" in their name.
SURROGATE_KEY_SETTING = "spark.feedhouse.pii.secret"

# Fallback when that config is unset, so demo runs are reproducible. It is publicly known and provides no security.
_DEMO_SURROGATE_KEY = "trial"

_log = logging.getLogger(__name__)


def secret_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count and locate the credentials in each document. `base_sha256` covers only the pattern matches."""
    docs = _read_documents(spark, snapshot)
    scanned = find_secrets(docs, find_common_identifiers(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def count_findings(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda finding: F.concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *map(count_findings, SECRET_PATTERNS),
        F.sha2(format_findings(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("secrets")).alias("spans"),
        count_findings(NOVEL_KIND),
    )


def shard_listing(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the documents to 24 shards balanced by byte size and list them. `slot` is a row's position in its shard."""
    docs = read_table(spark, snapshot, "documents")
    layout = plan_shards(docs, 24)
    return write_shards(docs, layout, new_scratch_path(spark, "shards")).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(layout.version).alias("map_version"),
    )


def token_store_listing(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write all documents to a token store, each terminated by token id 1, and list the store's contents."""
    store_path = new_scratch_path(spark, "tokens")
    write_tokens(_read_documents(spark, snapshot), store_path, end_id=1)
    return read_tokens(spark, store_path).drop("token_ids")


def pseudonymised_documents(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each text with PII replaced by surrogates, plus the count and kinds of the replacements."""
    replaced = replace_personal_data(
        _read_documents(spark, snapshot), get_surrogate_secret(spark)
    )
    return replaced.select(
        "doc_id",
        "text",
        F.size("entities").cast("bigint").alias("n_entities"),
        F.array_join("entities.kind", ",").alias("entity_kinds"),
    )


def toxicity_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score every document. Labels of `held_out` documents are excluded from training and can be used for evaluation."""
    return score_toxicity(
        _read_documents(spark, snapshot), train_snapshot_toxicity_model(spark, snapshot)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and Jaccard similarity >= 0.8."""
    return jaccard_components(_read_documents(spark, snapshot))


def contamination_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report each document's benchmark overlap, the number of matched items and the matching spans."""
    matches = find_benchmark_passages(
        _read_documents(spark, snapshot), read_table(spark, snapshot, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.array_join(
            F.transform("spans", lambda span: F.concat_ws(":", span.start, span.end)),
            ",",
        ).alias("spans"),
    )


def encoding_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Encode and decode each document, and report the token count and the digests of both results."""
    encoded = encode_texts(_read_documents(spark, snapshot), decoded_column="decoded")
    return encoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, snapshot: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_table(spark, snapshot, "embeddings")
    return find_nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings, 20)


def chat_report(turns: DataFrame) -> DataFrame:
    """Format a table of conversation turns and summarize each formatted conversation."""
    formatted = format_conversations(select_top_branches(turns_to_messages(turns)))
    return summarize_conversations(formatted).withColumnRenamed("tree_id", "conv_id")


def train_snapshot_toxicity_model(spark: SparkSession, snapshot: str) -> ToxicityModel:
    """Train on the snapshot's labels, excluding the 20% holdout set."""
    return train_toxicity(
        _read_documents(spark, snapshot),
        read_table(spark, snapshot, "labels").filter(~_is_held_out()),
    )


def get_surrogate_secret(spark: SparkSession) -> bytes:
    """Return the session's HMAC key for surrogates, or warn and fall back to the demo key if it is unset."""
    if not (key := spark.conf.get(SURROGATE_KEY_SETTING, None)):
        _log.warning(
            "%s is not set, so surrogates are made with a public key.",
            SURROGATE_KEY_SETTING,
        )
    return (key or _DEMO_SURROGATE_KEY).encode()


def _read_documents(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_table(spark, snapshot, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
