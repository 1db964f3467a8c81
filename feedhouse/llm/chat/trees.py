"""Enumerate and rank the root-to-leaf paths of reply trees.

A messages table has `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Traversal uses
pointer jumping: each self-join doubles the distance an edge spans, so the number of joins is
logarithmic in the maximum thread depth. The joins carry only ids and score sums, keyed by message,
so no tree has to fit in a single task. Each path stays one row until it is selected, which avoids
quadratic cost on a long thread that branches at every message.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.operators.joins import skew_aware_join
from feedhouse.operators.sequence import with_sequence
from feedhouse.scratch import materialize

# Maps each distance to the edges from a `node` to its ancestor (`above`) at that distance. An edge carries
# the score sum (`total`) and the non-null score count (`scored`) of the ancestors it spans.
AncestorLevels = dict[int, DataFrame]

_NODE_SCORE_EXPRS = [
    "coalesce(score, 0D) AS total",
    "bigint(score IS NOT NULL) AS scored",
]
_BRANCH_COLUMNS = ["tree_id", "branch", "leaf_id", "branch_score"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert turns (`conv_id`, `turn`, `role`, `text`) to messages, each with the previous row as its parent.

    Rows are ordered by turn, then role, then text, nulls first. Duplicate rows are kept, and rows
    with a null `conv_id` form one conversation. Other columns are ignored.
    """
    sort_columns = ["conv_id", "turn", "role", "text"]
    return with_sequence(
        turns.select(*sort_columns), "message_id", sort_columns
    ).selectExpr(
        "conv_id AS tree_id",
        "message_id",
        "message_id - 1 AS parent_id",
        "role",
        "text",
        "double(NULL) AS score",
    )


def select_top_branches(messages: DataFrame, top_k: int | None = 1) -> DataFrame:
    """Return the turns of each tree's `top_k` best root-to-leaf paths, or of all paths if `top_k=None`.

    Paths are ranked by mean message score descending, then length descending, then leaf id
    ascending. Returns one row per turn: `tree_id`, `branch` (the 1-based rank), `leaf_id`,
    `branch_score`, `turn` (0-based), `role` and `text`.

    A message whose parent is null or missing from its tree is a root. Null and NaN scores are ignored,
    and paths with no scores rank last. Rows with a null `tree_id` form one tree. Rows with the same
    message id, including null, are deduplicated to the greatest by score, parent, role and text.
    Messages in or below a cycle have no root and produce no path. Texts of any length are unchanged,
    empty input returns no rows, and other columns are ignored.
    """
    if top_k is not None and top_k < 1:
        raise ValueError("At least one branch must be kept.")
    score = F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score")

    def deduplicate_messages(*extra_columns: str) -> DataFrame:
        grouped = messages.groupBy(F.struct("tree_id", "message_id").alias("key"))
        return grouped.agg(
            F.max(F.struct(score, "parent_id", *extra_columns)).alias("content")
        ).select("key", "content.*")

    nodes = materialize(
        deduplicate_messages().select(
            "*", "key.*", F.monotonically_increasing_id().alias("node")
        ),
        "messages",
    )
    levels, leaves = _build_levels_and_leaves(nodes)

    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc_nulls_last("branch_score"), F.desc("length"), "leaf_id"
    )
    ranked = _score_paths(leaves, levels).withColumn(
        "branch", F.row_number().over(rank_window)
    )
    top_branches = materialize(
        ranked if top_k is None else ranked.filter(F.col("branch") <= top_k), "branches"
    )

    branch_nodes = skew_aware_join(
        _expand_branches(top_branches, levels), nodes.select("node", "key"), ["node"]
    )
    texts = deduplicate_messages("role", "text").select("key", "role", "text")
    # With a limit, a message is in at most `top_k` branches, so there are no hot keys and its text needs no extra shuffle.
    turns = (
        skew_aware_join(branch_nodes, texts, ["key"])
        if top_k is None
        else branch_nodes.join(texts, "key")
    )
    return turns.select(*_BRANCH_COLUMNS, "turn", "role", "text")


def _build_levels_and_leaves(nodes: DataFrame) -> tuple[AncestorLevels, DataFrame]:
    """Return the ancestor levels, longest distance first, and the leaves reachable from a root."""
    parents = nodes.selectExpr(
        "tree_id", "message_id AS parent_id", "node AS above", *_NODE_SCORE_EXPRS
    )
    replies = nodes.filter("parent_id IS NOT NULL").select(
        "tree_id", "parent_id", "node"
    )
    edges = skew_aware_join(
        replies, parents, ["tree_id", "parent_id"], nulls_match=True
    ).drop("tree_id", "parent_id")

    # Each level is smaller than the last until only nodes in or below a cycle remain.
    levels, edge_counts = {}, []
    while True:
        edges = materialize(edges, "links")
        if (edge_count := edges.count()) in (0, *edge_counts):
            break
        levels = {2 ** len(levels): edges, **levels}
        edge_counts.append(edge_count)
        edges = _jump_to_ancestor(edges, edges, "inner").drop("moved")

    internal_nodes = levels.get(1, edges).select(F.col("above").alias("node"))
    return levels, nodes.join(
        internal_nodes.union(edges.select("node")).distinct(), "node", "left_anti"
    )


def _jump_to_ancestor(df: DataFrame, level: DataFrame, how: str) -> DataFrame:
    """Advance each row's `above` along one edge of `level`, add that edge's sums, and flag whether it `moved`."""
    next_edges = level.selectExpr(
        "node AS above",
        "above AS higher",
        "total AS more_total",
        "scored AS more_scored",
    )
    updated_columns = {
        "moved": F.isnotnull("higher"),
        "above": F.coalesce("higher", "above"),
        "total": F.col("total") + F.zeroifnull("more_total"),
        "scored": F.col("scored") + F.zeroifnull("more_scored"),
    }
    return (
        skew_aware_join(df, next_edges, ["above"], how)
        .withColumns(updated_columns)
        .select(*df.columns, "moved")
    )


def _score_paths(leaves: DataFrame, levels: AncestorLevels) -> DataFrame:
    """Compute the `length` and `branch_score` of each leaf-to-root path, using one row per path."""
    paths = leaves.selectExpr(
        "tree_id",
        "message_id AS leaf_id",
        "node",
        "node AS above",
        "1L AS length",
        *_NODE_SCORE_EXPRS,
    )
    for distance, level in levels.items():
        paths = _jump_to_ancestor(paths, level, "left")
        paths = paths.withColumn(
            "length", F.expr(f"length + if(moved, {distance}, 0)")
        ).drop("moved")
    return paths.select(
        "tree_id",
        "leaf_id",
        "node",
        "length",
        F.try_divide("total", "scored").alias("branch_score"),
    )


def _expand_branches(branches: DataFrame, levels: AncestorLevels) -> DataFrame:
    """Expand each branch into one row per `node`, with its `turn` index."""
    branch_nodes = branches.selectExpr(*_BRANCH_COLUMNS, "node", "length - 1 AS turn")
    for distance, level in levels.items():
        stack_expr = f"stack(2, node, turn, above, turn - {distance}) AS (node, turn)"
        joined = skew_aware_join(
            branch_nodes, level.select("node", "above"), ["node"], "left"
        )
        branch_nodes = joined.selectExpr(*_BRANCH_COLUMNS, stack_expr).filter(
            "node IS NOT NULL"
        )
    return branch_nodes
