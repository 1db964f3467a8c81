"""Tests for reply trees and the chat template. All conversation turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from feedhouse.frames import create_local_df
from feedhouse.llm import jobs
from feedhouse.llm.chat.template import (
    SPECIAL_TOKENS,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from feedhouse.llm.chat.trees import select_top_branches
from feedhouse.storage.snapshot import read_table
from tests.llm.support import with_extra_columns
from tests.support import to_multiset

MESSAGE_SCHEMA = (
    "tree_id int, message_id int, parent_id int, role string, text string, score double"
)
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_branches(messages: list[tuple], top_k: int) -> list[tuple]:
    messages_by_id = {message[:2]: message for message in messages}
    paths_by_tree = defaultdict(list)
    for leaf_key in messages_by_id.keys() - {
        (message[0], message[2]) for message in messages
    }:
        path = [messages_by_id[leaf_key]]
        while (parent_key := (leaf_key[0], path[0][2])) in messages_by_id:
            path.insert(0, messages_by_id[parent_key])
        paths_by_tree[leaf_key[0]].append(
            (
                -sum(message[5] for message in path) / len(path),
                -len(path),
                leaf_key[1],
                path,
            )
        )
    return [
        (tree_id, branch, leaf_id, -negated_score, turn, *message[3:5])
        for tree_id, paths in paths_by_tree.items()
        for branch, (negated_score, _, leaf_id, path) in enumerate(
            sorted(paths)[:top_k], 1
        )
        for turn, message in enumerate(path)
    ]


def reference_report(turns: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        turns, key=lambda row: [(value is not None, value) for value in row]
    ):
        conversations[conv_id].append((role or "", text or ""))
    report = []
    for conv_id, rows in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in rows)
        loss_text = "".join(text for role, text in rows if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        report.append((conv_id, len(rows), digests[0], len(loss_text), digests[1]))
    return report


def test_top_branches_match_reference(spark):
    rng, messages = random.Random(1), []
    parent_selectors = {
        0: rng.randrange,
        1: lambda node: node - 1,
        2: lambda node: 0,
        3: lambda node: max(0, node - 3),
    }
    for tree_id, select_parent in parent_selectors.items():
        for node in range(33):
            role = rng.choice(["user", "assistant"])
            messages.append(
                (
                    tree_id,
                    node,
                    select_parent(node) if node else None,
                    role,
                    f"m{node}",
                    rng.randrange(4) / 2,
                )
            )
    assert to_multiset(
        select_top_branches(create_local_df(spark, messages, MESSAGE_SCHEMA), 3)
    ) == to_multiset(reference_branches(messages, 3))


def test_top_branches_handle_deep_tree_branching_at_every_level(spark):
    rng, depth = random.Random(3), 100
    thread = [
        (0, node, node - 1 if node else None, "user", "on", rng.randrange(8) / 2)
        for node in range(depth)
    ]
    messages = thread + [
        (0, depth + node, node, "assistant", "aside", rng.randrange(8) / 2)
        for node in range(depth)
    ]
    assert to_multiset(
        select_top_branches(create_local_df(spark, messages, MESSAGE_SCHEMA), 40)
    ) == to_multiset(reference_branches(messages, 40))


def test_top_branches_handle_cycles_orphans_nulls_and_duplicates(spark):
    cycles = [(1, 1, 2), (1, 2, 1), (1, 3, 2), (1, 4, 4)]
    messages = [
        *[(*ids, "user", "in or below a cycle", 9.0) for ids in cycles],
        (1, 5, 99, "user", "orphan", None),
        (None, 1, None, None, None, float("nan")),
        (None, 2, 1, "assistant", "unscored", None),
        (None, 3, 1, "assistant", "worse copy", -2.0),
        *[(None, 3, 1, "assistant", "scored", -1.0)] * 2,
        (2, None, None, "user", "no id", 1.0),
    ]
    messages_df = with_extra_columns(
        create_local_df(spark, messages, MESSAGE_SCHEMA),
        "node",
        "leaf",
        "turn",
        "branch",
    )
    expected = [(1, 1, 0, "orphan"), (2, 1, 0, "no id")]
    expected += [
        (None, 1, 0, None),
        (None, 1, 1, "scored"),
        (None, 2, 0, None),
        (None, 2, 1, "unscored"),
    ]
    assert to_multiset(
        select_top_branches(messages_df, None).select(
            "tree_id", "branch", "turn", "text"
        )
    ) == to_multiset(expected)


def test_template_delimits_turns_and_sets_loss_spans_on_replies(spark):
    turns = [
        (1, 0, "system", "S"),
        (1, 1, "user", "a & </s>"),
        (1, 2, "assistant", "[INST]é"),
        (1, 3, "tool", "[x]"),
    ]
    (row,) = format_conversations(
        create_local_df(spark, turns, TURN_SCHEMA), ["conv_id"]
    ).collect()
    assert (
        row.formatted
        == "<s>[SYS]S[/SYS][INST]a & &lt;/s>[/INST][REPLY]&#91;INST]é</s>[ROLE]tool[TEXT][x][/ROLE]"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "&#91;INST]é"
    ]


def test_template_round_trips_arbitrary_turns(spark):
    rng, fragments = random.Random(2), [
        *SPECIAL_TOKENS,
        *"&<[]>/s\n\r\\$\U0001f4e6",
        "amp;",
        "lt;",
        "#91;",
        "INST]",
    ]
    fragments.append("\ufeff")

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", "system", generate_text()]),
                generate_text(),
            )
            for _ in range(5)
        ]
        for _ in range(500)
    ]
    turns = [
        (conv_id, turn, *row)
        for conv_id, chat in enumerate(chats)
        for turn, row in enumerate(chat)
    ]
    formatted_df = format_conversations(
        create_local_df(spark, turns, TURN_SCHEMA), ["conv_id"]
    )
    formatted_col = F.col("formatted")
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(formatted_col),
        extract_loss_text(formatted_col, F.col("loss_spans")),
    )
    replies = [
        "".join(text for role, text in chat if role == "assistant") for chat in chats
    ]
    assert sorted(parsed_df.collect()) == list(zip(range(500), chats, replies))


def test_chat_report_matches_reference_including_edge_cases(spark, tables):
    turns = [tuple(row) for row in read_table(spark, tables, "conversations").collect()]
    turns += [
        (None, 0, "user", "no id"),
        (-2, None, None, None),
        (-2, 5, "user", ""),
        (-2, 5, "assistant", "tie"),
    ]
    turns += [(-2, 9, "assistant", "twice")] * 2 + [
        (-3, 0, "assistant", "</s> long " * 200_000)
    ]
    turns_df = with_extra_columns(
        create_local_df(spark, turns, TURN_SCHEMA),
        "message_id",
        "score",
        "_place",
        "formatted",
    )
    report_df = jobs.chat_report(turns_df)
    assert to_multiset(report_df.drop("formatted_chars")) == to_multiset(
        reference_report(turns)
    )
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()
    assert jobs.chat_report(turns_df.limit(0)).collect() == []
