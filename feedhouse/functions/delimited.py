"""SQL expressions for parsing a single CSV record.

Spark's `from_csv` silently repairs malformed quoting, so a corrupt record would load as if it were
valid. These expressions are strict: every quoted field must end with a closing quote.
"""

import re
from collections.abc import Sequence

from feedhouse.functions.declared_types import DeclaredType
from feedhouse.functions.sqltext import text_literal

# The Spark CSV reader's limit on fields per record, minus a safety margin.
_MAX_FIELDS = 20_000

# Matches a quoted field without its closing quote. Possessive quantifiers avoid regex engine recursion.
UNCLOSED_FIELD_PATTERN = '"(?:[^"]++|"")*+'


def strip_line_ending(record: str) -> str:
    """Build SQL that strips the trailing carriage return left in `record` by a CRLF line ending."""
    return (
        f"if(endswith({record}, '\\r'), left({record}, length({record}) - 1), {record})"
    )


def is_empty(record: str) -> str:
    """Build SQL that checks whether `record` is empty apart from its line ending."""
    return f"{record} IN ('', '\\r')"


def split_record(record: str, delimiter: str, quoted: bool) -> str:
    """Build SQL that splits `record` into an array of fields, returning null if its quoting is malformed.

    Fields are not trimmed, and empty fields become null. If `quoted` is set, a field starting with a
    double quote is parsed as a quoted field and may contain delimiters, line feeds and doubled quotes.
    """
    line = strip_line_ending(record)
    separator = re.escape(delimiter)
    split_sql = (
        f"transform(split({line}, {text_literal(separator)}, -1), f -> nullif(f, ''))"
    )
    if not quoted:
        return split_sql

    field_regex = field_pattern(f"[^{separator}]")
    record_regex = text_literal(rf"\A{field_regex}(?:{separator}{field_regex})*+\z")
    capture_regex = text_literal(f"({field_regex}){separator}")
    raw_fields_sql = f"regexp_extract_all(concat({line}, {text_literal(delimiter)}), {capture_regex}, 1)"
    unquote_sql = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""CASE WHEN NOT contains({record}, '"') THEN {split_sql}
        WHEN {line} RLIKE {record_regex} THEN transform({raw_fields_sql}, f -> nullif({unquote_sql}, '')) END"""


def is_valid_fast_path(
    record: str, delimiter: str, quoted: bool, types: Sequence[DeclaredType]
) -> str:
    """Build SQL that validates all fields of a typical record against `types` with a single regex match.

    Most records match and can skip per-field validation. Records that do not match may still be valid.
    """
    separator = re.escape(delimiter)
    field_regexes = []
    for declared_type in types:
        unquoted_regex, quoted_regex = (
            f"(?:{declared_type.safe_spelling(f'[^{end}]')})?+"
            for end in (separator, '"')
        )
        field_regexes.append(
            f'(?>"{quoted_regex}"|(?!"){unquoted_regex})' if quoted else unquoted_regex
        )
    pattern = text_literal(rf"\A{separator.join(field_regexes)}\z")
    return f"{strip_line_ending(record)} RLIKE {pattern}"


def is_self_contained(record: str, delimiter: str, quoted: bool) -> str:
    """Build SQL that checks whether `record` round-trips through a CSV file as the same single record.

    This excludes malformed quoting, unquoted line feeds, and input that readers handle
    specially: whitespace-only records, control characters and a leading byte order mark.
    """
    separator = re.escape(delimiter)
    field_regex = field_pattern(rf"[^{separator}\n]")
    record_regex = (
        f"{field_regex}(?:{separator}{field_regex}){{0,{_MAX_FIELDS - 1}}}+"
        if quoted
        else r"[^\n]*+"
    )
    lookaheads = r"(?!\uFEFF)(?=\s*+\S)(?=[^\x00-\x08\x0B-\x1F]*+\z)"
    pattern = text_literal(rf"\A{lookaheads}{record_regex}\z")
    return f"{strip_line_ending(record)} RLIKE {pattern}"


def field_pattern(unquoted_char_class: str) -> str:
    """Return a regex for a single field, either quoted or consisting of `unquoted_char_class` characters."""
    return f'(?:{UNCLOSED_FIELD_PATTERN}"|(?!"){unquoted_char_class}*+)'
