"""An injection-safe chat template that can be parsed back losslessly.

    <s>[SYS]system text[/SYS][INST]user text[/INST][REPLY]assistant text</s>[ROLE]tool[TEXT]its text[/ROLE]

In message text and role names, the first character of a special token is escaped as `&lt;` or `&#91;`,
and an ampersand that would start an escape sequence as `&amp;`. All other characters are unchanged.
"""

import codecs
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.columns import text_of

BOS_TOKEN = "<s>"

# The opening and closing markers of a turn, by role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# For any other role, the role name is written between the first two markers.
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")

SPECIAL_TOKENS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *CUSTOM_ROLE_MARKERS,
)
_ESCAPES = {"<": "&lt;", "[": "&#91;", "&": "&amp;"}


def format_conversations(
    turns: DataFrame, keys: Sequence[str] = ("tree_id", "branch")
) -> DataFrame:
    """Render the rows (`turn`, `role`, `text`) of each conversation, grouped by `keys`, as one string.

    Returns the keys, `formatted` and `loss_spans`: the `start` and `end` (exclusive) offsets of each
    assistant message, in code points. Each conversation must fit in a single column value.

    A null role or text is treated as empty, long texts are not truncated, and empty input returns no rows.
    Rows with the same turn are all kept, ordered by role and text. Other columns are ignored.
    """
    role, text = text_of("role"), text_of("text")
    opening = _get_role_marker(
        role,
        0,
        F.concat(
            F.lit(CUSTOM_ROLE_MARKERS[0]), escape(role), F.lit(CUSTOM_ROLE_MARKERS[1])
        ),
    )
    turn_parts = turns.select(
        F.struct(*keys).alias("keys"),
        "turn",
        "role",
        opening.alias("opening"),
        escape(text).alias("body"),
        _get_role_marker(role, 1, F.lit(CUSTOM_ROLE_MARKERS[2])).alias("closing"),
    )
    running_window = (
        Window.partitionBy("keys")
        .orderBy("turn", "role", "body")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered_turn = F.concat("opening", "body", "closing")
    with_offsets = turn_parts.withColumn(
        "end",
        F.sum(F.length(rendered_turn)).over(running_window)
        + len(BOS_TOKEN)
        - F.length("closing"),
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    conversations = with_offsets.groupBy("keys").agg(
        F.sort_array(F.collect_list(F.struct("end", rendered_turn.alias("piece"))))[
            "piece"
        ].alias("pieces"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", span))).alias(
            "loss_spans"
        ),
    )
    return conversations.select(
        "keys.*",
        F.concat_ws("", F.lit(BOS_TOKEN), "pieces").alias("formatted"),
        "loss_spans",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs."""
    token_pattern = f"(?:{_build_alternation(SPECIAL_TOKENS)})"
    custom_role_pattern = f"(?:{re.escape(CUSTOM_ROLE_MARKERS[0])}(.*?))?"
    pattern = F.lit(f"(?s){custom_role_pattern}({token_pattern})(.*?){token_pattern}")
    turns = F.substr(formatted, F.lit(len(BOS_TOKEN) + 1))
    groups = {"name": 1, "opening": 2, "body": 3}
    matches = F.arrays_zip(
        *(
            F.regexp_extract_all(turns, pattern, group).alias(name)
            for name, group in groups.items()
        )
    )

    def parse_turn(parts: Column) -> Column:
        known_roles = [
            F.when(parts["opening"] == opening, role)
            for role, (opening, _) in ROLE_MARKERS.items()
        ]
        role = F.coalesce(*known_roles, unescape(parts["name"]))
        return F.struct(role.alias("role"), unescape(parts["body"]).alias("text"))

    return F.transform(matches, parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    # Slicing UTF-8 rescans the text from the start for each span. Fixed-width UTF-32 allows random access.
    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substr(utf32, 4 * span.start + 1, 4 * (span.end - span.start))
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
        return unescape(
            F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")
        )

    encoded_once = F.array(F.encode(formatted, "UTF-32"))
    texts = F.transform(
        encoded_once,
        lambda utf32: F.transform(loss_spans, lambda span: extract_span(utf32, span)),
    )
    return F.array_join(texts[0], "")


def summarize_conversations(
    conversations: DataFrame, key: str = "tree_id"
) -> DataFrame:
    """Parse the output of `format_conversations` and compute counts and checksums to reconcile with the source."""
    formatted = F.col("formatted")
    parsed = conversations.select(
        key,
        parse_turns(formatted).alias("turns"),
        extract_loss_text(formatted, F.col("loss_spans")).alias("loss"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        key,
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def escape(text: Column) -> Column:
    """Escape text so that it contains no special tokens."""
    for char, escaped in reversed(_ESCAPES.items()):
        suffixes = [
            token[1:]
            for token in (*SPECIAL_TOKENS, *_ESCAPES.values())
            if token[0] == char
        ]
        text = F.regexp_replace(
            text, f"{re.escape(char)}(?={_build_alternation(suffixes)})", escaped
        )
    return text


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    for char, escaped in _ESCAPES.items():
        text = F.replace(text, F.lit(escaped), F.lit(char))
    return text


def _get_role_marker(role: Column, marker_index: int, default: Column) -> Column:
    return F.coalesce(
        *(
            F.when(role == name, pair[marker_index])
            for name, pair in ROLE_MARKERS.items()
        ),
        default,
    )


def _build_alternation(strings: Sequence[str]) -> str:
    return "|".join(map(re.escape, strings))
