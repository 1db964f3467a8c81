"""Test secret scanning against reference regular expressions. All credentials here are synthetic."""

import hashlib
import random
import re
import string

from feedhouse.llm import jobs
from feedhouse.llm.secret_scan import NOVEL_KIND, find_common_identifiers, find_secrets
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    make_numbered_corpus,
    with_extra_columns,
)

RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def reference_scan(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_key(rng: random.Random, length: int) -> str:
    return "".join(rng.choices(string.ascii_letters + string.digits, k=length))


def detect_novel_secrets(spark, texts: list[str], identifiers=()) -> list[list[str]]:
    rows_by_id = collect_by_id(
        find_secrets(make_numbered_corpus(spark, texts), identifiers)
    )
    return [
        [text[s.start : s.end] for s in rows_by_id[i].secrets if s.kind == NOVEL_KIND]
        for i, text in enumerate(texts)
    ]


def test_pattern_findings_match_reference_scan(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é",
        "\U0001f511",
    ]
    fragments += ["abc", "0123456789ab", "AKIA", "ABCDEFGH", "token=", "x"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    rows_by_id = collect_by_id(find_secrets(make_numbered_corpus(spark, texts)))
    assert {finding.kind for row in rows_by_id.values() for finding in row.secrets} >= {
        "assign",
        "access",
        "hex",
    }
    for i, text in enumerate(texts):
        assert [
            finding[:3]
            for finding in rows_by_id[i].secrets
            if finding.kind != NOVEL_KIND
        ] == reference_scan(text)


def test_assignment_span_includes_name_and_reports_value_offset(spark, tmp_path):
    docs = make_numbered_corpus(
        spark, ["\U0001f511 Token = '" + "0123456789ab" * 2 + "' password=short"]
    )
    findings = [
        (finding.kind, finding.start, finding.value_start, finding.end)
        for finding in find_secrets(docs).first().secrets
    ]
    assert findings == [("assign", 2, 11, 35), ("hex", 11, 11, 35)]

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    serialised_spans = "assign:2:35,hex:11:35"
    digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
    assert jobs.secret_report(spark, str(tmp_path)).first()[:6] == (
        0,
        1,
        0,
        1,
        digest,
        serialised_spans,
    )


def test_detects_random_keys_in_sensitive_contexts(spark):
    rng = random.Random(2)
    templates = [
        "Authorization: Bearer {}",
        "connect('db://app:{}@host/db')",
        "the signing key is {} (do not share)",
    ]
    keys = [random_key(rng, rng.randint(16, 64)) for _ in range(150)]
    assert detect_novel_secrets(
        spark, [rng.choice(templates).format(key) for key in keys]
    ) == [[key] for key in keys]
    assert detect_novel_secrets(spark, [f"key {keys[0]} key {keys[0]}"]) == [
        [keys[0]] * 2
    ]


def test_ignores_identifiers_placeholders_and_keys_outside_sensitive_contexts(spark):
    texts = [
        "key = get(defaultServiceAccountCredentials)",
        "Authorization: Bearer YourAccessTokenHere1234567890",
        "auth(xxxxxxxxXXXXXXXXxxxxxxxx)",
        "class QuokkaBurrow; class ZebraCrossing; key(ZebraCrossingQuokkaBurrow2)",
        "the key word is Donaudampfschifffahrtsgesellschaft",
        f"build number {random_key(random.Random(3), 32)}",
    ]
    assert detect_novel_secrets(spark, texts) == [[]] * len(texts)


def test_compressor_is_primed_with_common_identifiers_but_not_leaked_keys(spark):
    identifier = "quokkaJumpsWhizzyFjord"
    key = random_key(random.Random(4), 30)
    texts = [f"key({identifier})", f"call {identifier}", f"key {key}", f"key {key}"]
    identifiers = find_common_identifiers(make_numbered_corpus(spark, texts))
    assert identifiers == [identifier]
    assert detect_novel_secrets(spark, texts[:1]) == [[identifier]]
    assert detect_novel_secrets(spark, texts, identifiers) == [[], [], [key], [key]]


def test_handles_edge_case_rows(spark):
    long_text = "é " * 3_000_000 + "secret=made-up"
    rows = [
        (None, None),
        (1, ""),
        (2, "token=made-up"),
        (2, "token=made-up"),
        (3, long_text),
    ]
    docs = with_extra_columns(make_corpus(spark, rows), "secrets")
    result = find_secrets(docs)
    assert result.columns == docs.columns and len(scanned_rows := result.collect()) == 5
    assert all(
        [finding[:3] for finding in row.secrets] == reference_scan(row.text)
        for row in scanned_rows
    )
    assert (
        find_secrets(docs.limit(0), find_common_identifiers(docs.limit(0))).collect()
        == []
    )


def test_job_matches_reference_scan(spark, tables, sample_texts):
    rows_by_id = collect_by_id(jobs.secret_report(spark, tables))
    assert rows_by_id.keys() == sample_texts.keys() and any(
        row.n_assign for row in rows_by_id.values()
    )
    for doc_id, text in sample_texts.items():
        spans, row = reference_scan(text), rows_by_id[doc_id]
        serialised_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind, *_ in RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert set(serialised_spans) <= set(row.spans.split(","))
