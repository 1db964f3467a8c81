"""Assign a unique surrogate to each entity in a corpus and substitute it for every mention."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.frames import union_all
from feedhouse.llm.columns import (
    column,
    text_of,
    get_unique_column_name,
    wrap_rows_in_struct,
)
from feedhouse.llm.pii.detection import (
    GivenNames,
    has_entities,
    normalize_mention,
    classify_mention,
    mention_pattern,
)
from feedhouse.llm.pii.surrogates import hmac_sha256, apply_mention_format, surrogate
from feedhouse.operators.joins import MAX_BROADCAST_KEYS, BatchKeys, skew_aware_join
from feedhouse.scratch import materialize

_ENTITY_KEYS = ["kind", "identity"]
_REPLACEMENTS_TYPE = "array<struct<kind: string, surrogate: string>>"


def replace_personal_data(
    docs: DataFrame,
    key: bytes,
    *,
    text_column: str = "text",
    entities_column: str = "entities",
    names: GivenNames = GivenNames(),
) -> DataFrame:
    """Replace names, email and IP addresses, and phone, card, account and social security numbers.

    All mentions of an entity in `docs` get the same surrogate, formatted to match each mention. Surrogates
    are unique per entity and never equal an entity in `docs`. The same `key` produces the same
    surrogates across runs, except for entities that hit a collision in one of the runs. The added
    `entities_column` lists the `kind` and `surrogate` of each mention. Only texts with mentions are shuffled;
    they are written to scratch space unredacted, so treat it and query plans as being as sensitive as `docs` and `key`.

    Null, empty and PII-free texts are returned unchanged with no entities, and long texts are not truncated.
    Duplicate rows are kept and get identical texts, ids are not used, and an empty table yields no rows. An
    existing `entities_column` is overwritten, and all other columns are preserved.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    text = text_of("text")
    matched = wrap_rows_in_struct(docs, text_column).filter(has_entities(text, names))
    matched = matched.withColumn("pattern", mention_pattern(text, names))
    mentions = F.regexp_extract_all(text, F.col("pattern"), 0)
    pii_docs = materialize(
        matched.select("row", "pattern", mentions.alias("mentions")), "mentions"
    )
    # Texts with the same mentions, such as duplicates, share one list of replacements.
    pii_docs = pii_docs.withColumn(
        "list", F.unhex(F.sha2(F.array_join("mentions", "\n"), 256))
    )

    mention_rows = pii_docs.select(
        "list", F.posexplode("mentions").alias("place", "mention")
    ).distinct()
    mention_rows = mention_rows.withColumn("kind", classify_mention(F.col("mention")))
    mention_rows = mention_rows.withColumn(
        "identity", normalize_mention(F.col("mention"), F.col("kind"))
    )
    surrogates = assign_surrogates(mention_rows.select(*_ENTITY_KEYS), key, names)
    formatted_surrogate = apply_mention_format(
        *map(F.col, ["mention", *_ENTITY_KEYS, "surrogate"])
    )
    replacements = (
        skew_aware_join(mention_rows, surrogates, _ENTITY_KEYS, "left")
        .select(
            "list",
            F.struct(
                "place",
                F.struct("kind", formatted_surrogate.alias("surrogate")).alias(
                    "entity"
                ),
            ).alias("entry"),
        )
        .groupBy("list")
        .agg(F.sort_array(F.collect_list("entry"))["entity"].alias("entities"))
    )

    segments = F.split(F.make_valid_utf8(F.col("row")[text_column]), F.col("pattern"))
    empty_entities = F.array().cast(_REPLACEMENTS_TYPE)
    entities = F.coalesce("entities", empty_entities)
    text_parts = F.zip_with(
        segments,
        entities["surrogate"],
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    result_column = get_unique_column_name(docs, "new")
    rewritten_docs = (
        skew_aware_join(pii_docs, replacements, ["list"], "left")
        .select(
            "row.*",
            F.struct(
                F.array_join(text_parts, "").alias("text"), entities.alias("entities")
            ).alias(result_column),
        )
        .withColumns(
            {
                text_column: F.col(result_column)["text"],
                entities_column: F.col(result_column)["entities"],
            }
        )
        .drop(result_column)
    )
    clean_docs = _filter_docs_without_pii(docs, pii_docs, text_column, names)
    return clean_docs.withColumn(entities_column, empty_entities).union(rewritten_docs)


def assign_surrogates(
    entities: DataFrame, key: bytes, names: GivenNames = GivenNames()
) -> DataFrame:
    """Assign each distinct (`kind`, `identity`) a `surrogate` that collides with no identity or other surrogate.

    Each attempt generates a candidate for every pending entity. An unused candidate is assigned to the
    lowest identity that generated it, and the remaining entities retry with their next keyed hash.
    """
    pending = materialize(entities.distinct(), "entities")
    reserved = [pending.select("kind", F.col("identity").alias("surrogate"))]
    assigned = []
    kind, identity = map(F.col, _ENTITY_KEYS)
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        identity.asc_nulls_first()
    )
    for attempt in count():
        num_pending = pending.count()
        if assigned and not num_pending:
            return union_all(assigned)
        seed = hmac_sha256(key, F.concat_ws("\n", kind, identity, F.lit(attempt)))
        candidates = pending.withColumn("seed", seed).select(
            *_ENTITY_KEYS,
            surrogate(kind, identity, F.col("seed"), attempt, names).alias("surrogate"),
        )
        candidates = materialize(candidates, "proposals")
        collisions = BatchKeys(
            candidates, ["kind", "surrogate"], num_pending
        ).concerned(union_all(reserved))
        combined = candidates.unionByName(collisions, allowMissingColumns=True)
        ranked = combined.withColumn(
            "won", F.row_number().over(collision_window) == 1
        ).filter(identity.isNotNull())
        ranked = materialize(ranked, "surrogates")
        assigned.append(ranked.filter("won").drop("won"))
        reserved.append(assigned[-1].drop("identity"))
        pending = ranked.filter("NOT won").select(*_ENTITY_KEYS)


def _filter_docs_without_pii(
    docs: DataFrame, pii_docs: DataFrame, text_column: str, names: GivenNames
) -> DataFrame:
    """Return the rows that are not in `pii_docs`, without shuffling `docs`.

    Only texts whose hash matches one in `pii_docs` are rescanned, unless there are too many hashes to broadcast.
    """
    is_clean = ~has_entities(text_of(text_column), names)
    if pii_docs.count() > MAX_BROADCAST_KEYS:
        return docs.filter(is_clean)
    hash_column = get_unique_column_name(docs, "digest")
    pii_hashes = pii_docs.select(
        F.xxhash64(F.col("row")[text_column]).alias(hash_column)
    ).distinct()
    joined = docs.join(
        F.broadcast(pii_hashes),
        F.xxhash64(column(text_column)) == F.col(hash_column),
        "left",
    )
    return joined.filter(F.isnull(hash_column) | is_clean).drop(hash_column)
