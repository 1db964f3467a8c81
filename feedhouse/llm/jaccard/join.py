"""Cluster documents by the Jaccard similarity of their word n-grams, with no false negatives.

1. Identical shingle sets are deduplicated, and the prefix filter in `sieve` prunes sets that cannot match.
2. An inverted index is built over the remaining sets. Shingles with the same posting list are merged into
   one weighted list, and shingles exclusive to one set are only counted, so a typical near-duplicate
   reduces to a few entries.
3. Similar sets that differ only in exclusive shingles, such as filled-in templates, collapse into one record.
4. `tiles` runs DivideSkip for every record, and `components` finds the connected components of the matches.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from feedhouse.llm.columns import column, get_unique_column_name
from feedhouse.llm.jaccard.components import connected_components
from feedhouse.llm.jaccard.shingles import compute_shingle_sets
from feedhouse.llm.jaccard.sieve import head_size, flag_candidate_sets
from feedhouse.llm.jaccard.similarity import Similarity
from feedhouse.llm.jaccard.tiles import search_links, search_spanning_links
from feedhouse.operators.joins import MAX_BROADCAST_KEYS, BatchKeys, skew_aware_join
from feedhouse.scratch import materialize


def jaccard_components(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_entries: int = 30_000,
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per input row: its id, `n_shingles`, `component_id` (the minimum id in its
    connected component) and `n_links` (the number of other rows directly linked to it).
    With `count_links=False`, an `is_linked` flag replaces that count, and members of a large
    component are no longer compared once they are known to be connected.
    `block_entries` caps the posting list entries on each side of a search task and does not affect results.
    Shingles are compared by their 64-bit hashes.

    A null or blank text has no shingles and no links, and a text with fewer than `width` words is a
    single shingle. Texts are never truncated. Duplicate rows are linked to each other. A row with a
    null id is linked as usual but never supplies the component id. Empty input returns no rows. Other
    columns are ignored, regardless of their names.
    """
    if width < 1 or block_entries < 1:
        raise ValueError("width and block_entries must be positive.")
    similarity = Similarity.of(threshold)
    texts = docs.select(
        column(id_column).alias("doc_id"), column(text_column).alias("text")
    )
    doc_prefixes = materialize(
        compute_shingle_sets(texts, width, partial(head_size, similarity=similarity)),
        "members",
    )
    distinct_sets = (
        doc_prefixes.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("documents"))
    )
    flagged_sets = flag_candidate_sets(
        distinct_sets, doc_prefixes, similarity
    ).withColumn("set_id", F.monotonically_increasing_id())
    sets = materialize(flagged_sets, "sets")

    indexed_sets = materialize(
        _with_posting_lists(sets.filter("hopeful"), texts, width, similarity), "lists"
    )
    records = materialize(
        indexed_sets.groupBy("record_key").agg(
            F.min("set_id").alias("node"),
            F.min("first_id").alias("first_id"),
            F.sum("documents").alias("documents"),
            F.first("size").alias("size"),
            F.first("lists").alias("lists"),
        ),
        "records",
    )
    search = search_links if count_links else search_spanning_links
    links = materialize(search(records, similarity, block_entries), "links")
    candidate_stats = skew_aware_join(
        indexed_sets.select("set_id", "record_key"),
        _get_component_stats(records, links),
        ["record_key"],
    )

    set_stats = sets.join(candidate_stats, "set_id", "left").select(
        "fingerprint",
        F.coalesce("component_id", "first_id").alias("component_id"),
        F.coalesce("n_links", F.col("documents") - 1).alias("n_links"),
    )
    return skew_aware_join(
        doc_prefixes, set_stats.filter("n_links > 0"), ["fingerprint"], "left"
    ).select(
        F.col("doc_id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (
            F.coalesce("n_links", F.lit(0)).alias("n_links")
            if count_links
            else F.isnotnull("n_links").alias("is_linked")
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Keep the document with the lowest id in each component from `jaccard_components`, preserving all columns.

    Texts with no words belong to no component and are all kept. Documents are identified by id: rows with
    a null id are kept, and if several rows share an id that occurs in a component, at most one is kept.
    """
    docs_with_id = docs.filter(column(id_column).isNotNull())
    linked_docs = jaccard_components(
        docs_with_id, id_column=id_column, count_links=False, **options
    ).filter("is_linked")
    join_key = get_unique_column_name(docs, "id")
    canonical_counts = linked_docs.groupBy(column(id_column).alias(join_key)).agg(
        F.count_if(column(id_column) == F.col("component_id")).alias("first_rows")
    )
    duplicates = materialize(canonical_counts.filter("first_rows != 1"), "surplus")
    n_duplicate_ids, n_repeated_canonical_ids = duplicates.agg(
        F.count("*"), F.count_if(F.col("first_rows") > 1)
    ).first()

    duplicate_ids = duplicates.select(join_key)
    join_condition = column(id_column) == F.col(join_key)
    can_broadcast = n_duplicate_ids <= MAX_BROADCAST_KEYS and isinstance(
        duplicate_ids.schema[join_key].dataType, IntegralType
    )
    deduplicated = docs.join(
        F.broadcast(duplicate_ids) if can_broadcast else duplicate_ids,
        join_condition,
        "left_anti",
    )
    if not n_repeated_canonical_ids:
        return deduplicated
    repeated_canonical_docs = docs.join(
        duplicates.filter("first_rows > 1").select(join_key),
        join_condition,
        "left_semi",
    )
    return deduplicated.union(repeated_canonical_docs.dropDuplicates([id_column]))


def _with_posting_lists(
    sets: DataFrame, texts: DataFrame, width: int, similarity: Similarity
) -> DataFrame:
    """Add each set's weighted posting `lists` and `record_key`, dropping sets with too few shared shingles."""
    representative_ids = BatchKeys(
        sets.select(F.col("first_id").alias("doc_id")), ["doc_id"], sets.count()
    )
    shingled = compute_shingle_sets(
        representative_ids.concerned(texts), width, lambda size: size
    ).select("fingerprint", "shingles")
    postings = (
        shingled.dropDuplicates(["fingerprint"])
        .join(sets, "fingerprint")
        .select("set_id", F.explode("shingles").alias("shingle"))
    )
    posting_lists = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("length"),
            F.bit_xor(F.xxhash64("set_id")).alias("list_id"),
            F.min("set_id").alias("leader"),
        )
        .filter("length > 1")
    )
    entry_columns = ["length", "list_id", "leader"]
    # Joining on the bitwise complement lets Spark split a hot shingle, as in `skew_aware_join`,
    # while keeping a single join key so that radix sort still applies.
    matched = postings.join(
        posting_lists.withColumnRenamed("shingle", "listed"),
        F.expr("~shingle = ~listed"),
    )
    entries = matched.groupBy("set_id", *entry_columns).agg(
        F.count("*").alias("weight")
    )
    shared_lists = entries.groupBy("set_id").agg(
        F.sum("weight").alias("shared"),
        F.sort_array(F.collect_list(F.struct(*entry_columns, "weight"))).alias("lists"),
    )

    size = F.col("size")
    unmergeable_set_id = F.when(
        ~similarity.reached(F.col("shared"), size, size), F.col("set_id")
    )
    record_key = F.struct(
        F.xxhash64("size", "lists").alias("content"),
        F.col("lists")[0]["leader"].alias("leader"),
        F.coalesce(unmergeable_set_id, F.lit(-1)).alias("apart"),
    )
    return (
        sets.join(shared_lists, "set_id")
        .filter(similarity.reachable(F.col("shared"), size))
        .select(
            "set_id",
            "first_id",
            "documents",
            "size",
            "lists",
            record_key.alias("record_key"),
        )
    )


def _get_component_stats(records: DataFrame, links: DataFrame) -> DataFrame:
    """Return `component_id` and `n_links` for the documents of each `record_key`."""
    with_roots = (
        records.drop("lists")
        .join(
            links.groupBy("node").agg(F.sum("linked").alias("linked")), "node", "left"
        )
        .join(connected_components(links.select("node", "root")), "node", "left")
        .selectExpr(
            "record_key",
            "first_id",
            "coalesce(root, node) AS root",
            "documents - 1 + coalesce(linked, 0) AS n_links",
        )
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_aware_join(with_roots, component_ids, ["root"]).select(
        "record_key", "component_id", "n_links"
    )
