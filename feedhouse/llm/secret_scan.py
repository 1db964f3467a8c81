"""Detect credentials in text using regex patterns and a compression-based novelty score.

Identifiers and placeholders repeat the surrounding code or common programming terms, so zstandard
needs few extra bytes to encode them given that context. A randomly generated key has no such redundancy.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.batches import Kernel, with_computed_columns
from feedhouse.llm.columns import text_of

# Kind -> (regex, minimum length). A finding spans the whole match; the minimum applies to the captured value.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
NOVEL_KIND = "novel"

# Words common in identifiers and placeholders. Their usual case styles go into the compression dictionary.
IDENTIFIER_WORDS = """
    access account address admin api application args array attribute auth authentication authorization
    base bearer bucket buffer builder cache certificate change client cloud code config configuration
    connection content context create credentials current data database decode default description
    development digest directory dummy element enabled encode encryption endpoint environ environment
    error example expires factory field file format from generate get handler hash header helper here
    host identifier index input insert instance internal item key length list load local location login
    manager master message method model name none null number object options output parameter params parse
    password path placeholder port private process production project property provider public random read
    redacted refresh replace request required resource response result sample secret security server
    service session settings signature signing storage store string system test this timeout token type
    update user username validate value variable vault with your
""".split()
_COMMON_SEQUENCES = (
    "0123456789 1234567890 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ"
)

# A sensitive context is a credential keyword, the userinfo part of a URL, or a known key prefix.
_SENSITIVE_CONTEXT_PATTERN = (
    r"(?i:passw|passphrase|pwd|secret|token|key|credential|auth|bearer|signature|session|cookie)"
    r"|://[^\s/:@]+:|\b(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|eyJ)"
)
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"

# Characters searched for a sensitive context before a candidate, and used as compression context on each side.
_KEYWORD_WINDOW = 48
_CONTEXT_WINDOW = 512

# Without compressible padding, zstandard stores very short inputs uncompressed, which inflates their novelty.
_PADDING = bytes(128)


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    *,
    text_column: str = "text",
    min_novelty: float = 0.7,
) -> DataFrame:
    """Add `secrets`, with each finding's `kind`, `start` and `end` (code points, end exclusive), and `novelty`.

    An `assign` finding starts at the credential's name. The secret value, which `novelty` scores,
    starts at `value_start`; for all other kinds, `value_start` equals `start`.

    Each pattern in `SECRET_PATTERNS` is applied independently, giving leftmost, non-overlapping matches.
    A `novel` finding is any other string of 16 or more key characters in a sensitive context that costs
    at least `min_novelty` compressed bytes per character, given the surrounding text, `IDENTIFIER_WORDS`
    and `identifiers`. Findings are ordered by start, then kind.

    Null or empty texts have no findings, and long texts are scanned in full. Rows are scanned
    independently, including duplicates, and empty input returns no rows. An existing `secrets` column
    is replaced; all other columns are preserved.
    """
    dictionary = _build_compression_dictionary(identifiers)

    def create_kernel() -> Kernel:
        scanner = _SecretScanner(dictionary, min_novelty)
        return lambda texts: [scanner.scan(texts)]

    result_schema = "secrets array<struct<kind: string, start: int, end: int, novelty: double, value_start: int>>"
    return with_computed_columns(
        docs, text_of(text_column), result_schema, create_kernel
    )


def find_common_identifiers(
    docs: DataFrame, count: int = 2000, *, text_column: str = "text"
) -> list[str]:
    """Return the top `count` snake_case and camelCase identifiers by document frequency (minimum 2).

    Only identifiers made of word-like parts qualify, so a key leaked into many documents is not included.
    """
    pattern = r"\b(?:[A-Za-z][a-z]{1,15}+(?:[_A-Z][a-z]{2,15}+){1,5}+|[A-Z]{2,15}+(?:_[A-Z]{2,15}+){1,5}+)\b"
    identifiers = F.array_distinct(
        F.regexp_extract_all(text_of(text_column), F.lit(pattern), 0)
    )
    counts_df = (
        docs.select(F.explode(identifiers).alias("name"))
        .groupBy("name")
        .count()
        .filter("count > 1")
    )
    return [row.name for row in counts_df.orderBy(F.desc("count"), "name").take(count)]


def _build_compression_dictionary(identifiers: Sequence[str]) -> bytes:
    """Build a raw-content dictionary with the most useful strings last, where back-references are shortest."""
    words = IDENTIFIER_WORDS
    case_variants = (
        "_".join(words).upper(),
        "-".join(words),
        "".join(map(str.title, words)),
        "_".join(words),
    )
    return " ".join(
        [*reversed(identifiers), _COMMON_SEQUENCES, *case_variants]
    ).encode()


class _SecretScanner:
    def __init__(self, dictionary: bytes, min_novelty: float):
        self._min_novelty = min_novelty
        self._patterns = {
            kind: (re.compile(pattern, re.ASCII), min_len)
            for kind, (pattern, min_len) in SECRET_PATTERNS.items()
        }
        self._candidate = re.compile(_CANDIDATE_PATTERN)
        self._sensitive = re.compile(_SENSITIVE_CONTEXT_PATTERN, re.ASCII)
        self._anything = "|".join(
            [
                *(pattern for pattern, _ in SECRET_PATTERNS.values()),
                _SENSITIVE_CONTEXT_PATTERN,
            ]
        )
        # Identifier parts are short, so allow 3-byte matches and use a high level for good match selection.
        params = zstandard.ZstdCompressionParameters.from_level(
            16, dict_size=len(dictionary), min_match=3
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(compression_params=params)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        )

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the findings for each text. A fast regex prefilter skips texts that cannot match."""
        findings: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, self._anything)
        ).to_pylist():
            text = texts[row_index].as_py()
            pattern_findings = list(self._matched(text))
            novel_findings = self._novel(
                text,
                {(value_start, end) for _, _, end, _, value_start in pattern_findings},
            )
            findings[row_index] = sorted(
                [*pattern_findings, *novel_findings], key=lambda finding: finding[1]
            )
        return findings

    def _matched(self, text: str) -> Iterator[tuple]:
        for kind, (pattern, min_len) in self._patterns.items():
            for match in pattern.finditer(text):
                if len(match[1]) >= min_len:
                    yield kind, *match.span(), self._novelty(
                        text, *match.span(1)
                    ), match.start(1)

    def _novel(self, text: str, known_spans: set[tuple[int, int]]) -> Iterator[tuple]:
        for match in self._candidate.finditer(text):
            start, end = match.span()
            preceding_match = self._sensitive.search(
                text, max(0, start - _KEYWORD_WINDOW), start
            )
            context_match = preceding_match or self._sensitive.match(text, start)
            if (
                context_match
                and (start, end) not in known_spans
                and not _is_plain_word(match[0])
            ):
                if (novelty := self._novelty(text, start, end)) >= self._min_novelty:
                    yield NOVEL_KIND, start, end, novelty, start

    def _novelty(self, text: str, start: int, end: int) -> float:
        """Return the candidate's marginal compressed bytes per character.

        Copies of the candidate are removed from the context, since they would lower its score.
        """
        candidate = text[start:end]
        surrounding_text = (
            text[max(0, start - _CONTEXT_WINDOW) : start]
            + text[end : end + _CONTEXT_WINDOW]
        )
        context = self._candidate.sub(
            lambda match: "" if match[0] in candidate else match[0], surrounding_text
        )
        baseline = _PADDING + context.encode()
        compress = self._compressor.compress
        return max(
            0, len(compress(baseline + candidate.encode())) - len(compress(baseline))
        ) / len(candidate)


def _is_plain_word(candidate: str) -> bool:
    """Detect long natural-language words, which also compress poorly but have no digits or inner case changes."""
    return re.fullmatch(r"[A-Z]?[a-z/_-]+|[A-Z/_-]+", candidate) is not None
