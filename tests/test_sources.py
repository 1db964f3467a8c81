"""Tests for feed configuration and the three stage types. The malformed records are synthetic."""

import csv
import gzip
import io
import random
import re
from decimal import Decimal

import pytest

from feedhouse.frames import create_local_df
from feedhouse.functions.declared_types import declare_columns
from feedhouse.operators.tracking import Mode
from feedhouse.sources.archive import ARCHIVE_SCHEMA, ArchiveStage
from feedhouse.sources.feeds import (
    HEADER_SCHEMA,
    MAPPING_SCHEMA,
    FeedConfigIssue,
    read_feeds,
)
from feedhouse.sources.folders import FolderStage
from feedhouse.sources.formats import FORMATS
from feedhouse.sources.framing import RecordFramer
from feedhouse.sources.records import (
    IS_VALID,
    get_valid_rows,
    cast_records,
    parse_well_formed_records,
)
from feedhouse.sources.restore import RestoredStage
from feedhouse.sources.stages import FileArrival
from tests import bruteforce
from tests.feeds import GZIP_FORMAT, QUOTED_FORMAT, T0, T1, deliver, make_feed
from tests.support import to_multiset

PLAIN_WITH_HEADER = "S3_CSV_COMMA_WO_DOUBLE_QUOTES_SKIP_HEADER_1"
GZIP_WITH_HEADER = "S3_CSV_COMMA_WITH_DOUBLE_QUOTES_GZIP_SKIP_HEADER_1"


def test_read_feeds_reports_first_config_issue_per_feed(spark):
    valid_columns = [(20, "V", "string"), (10, "K", "number")]
    cases = [
        ("RAW.T", QUOTED_FORMAT.lower(), None, " K , v ", valid_columns, None),
        ("RAW.T", QUOTED_FORMAT, "append", None, valid_columns, None),
        (None, "TAB", "FULL", "k", valid_columns, FeedConfigIssue.LOCATION),
        (
            "RAW.T",
            QUOTED_FORMAT.replace("COMMA", "TAB"),
            "FULL",
            "k",
            [],
            FeedConfigIssue.FORMAT,
        ),
        ("RAW.T", QUOTED_FORMAT, "DELTA", "k", [], FeedConfigIssue.MAPPING),
        (
            "RAW.T",
            QUOTED_FORMAT,
            "FULL",
            "k",
            [*valid_columns, (10, "w", "date")],
            FeedConfigIssue.MAPPING,
        ),
        (
            "RAW.T",
            QUOTED_FORMAT,
            "FULL",
            "k",
            [*valid_columns, (30, "k", "date")],
            FeedConfigIssue.MAPPING,
        ),
        (
            "RAW.T",
            QUOTED_FORMAT,
            "FULL",
            "k",
            [*valid_columns, (None, "w", "date")],
            FeedConfigIssue.MAPPING,
        ),
        (
            "RAW.T",
            QUOTED_FORMAT,
            "FULL ",
            None,
            valid_columns,
            FeedConfigIssue.LOAD_TYPE,
        ),
        ("RAW.T", QUOTED_FORMAT, "", "k", valid_columns, FeedConfigIssue.LOAD_TYPE),
        ("RAW.T", QUOTED_FORMAT, "Bulk", "k,", valid_columns, FeedConfigIssue.KEYS),
    ]
    header_rows, mapping_rows = [], []
    for i, (destination, format_name, load_type, keys, columns, _) in enumerate(cases):
        header_rows.append(
            (
                i,
                "f",
                "p/",
                destination,
                "IN",
                format_name,
                *[None] * 3,
                load_type,
                keys,
                *[None] * 3,
            )
        )
        mapping_rows += [(0, i, *column, False, None, None) for column in columns]
    feeds = read_feeds(
        create_local_df(spark, header_rows, HEADER_SCHEMA),
        create_local_df(spark, mapping_rows, MAPPING_SCHEMA),
    )

    assert [feed.problem for feed in feeds] == [case[-1] for case in cases]
    assert (feeds[0].mode, feeds[0].keys, feeds[0].column_names) == (
        Mode.FULL,
        ("k", "v"),
        ["k", "v"],
    )
    assert not feeds[0].scheduled


def test_defines_sixteen_distinct_formats():
    assert len(set(FORMATS.values())) == 16


@pytest.mark.parametrize("name", FORMATS)
def test_each_format_round_trips(stage, landing, name):
    dialect = FORMATS[name]
    values = [
        " a ",
        None,
        "NULL",
        "\\n",
        "#é",
        f'"{dialect.delimiter}\n' if dialect.quoted else '"a',
    ]
    rows = [("k", "v")] * dialect.skip_header + list(enumerate(values))
    buffer = io.StringIO()
    quote_options = (
        {} if dialect.quoted else {"quoting": csv.QUOTE_NONE, "quotechar": None}
    )
    csv.writer(buffer, delimiter=dialect.delimiter, **quote_options).writerows(rows)
    for file in ("a.csv", "day/b.csv"):
        deliver(landing, f"feed1/{file}" + ".gz" * dialect.gzip, buffer.getvalue())

    feed = make_feed(format_name=name)
    typed_df = cast_records(stage.records(feed), feed).select("k", "v", IS_VALID)
    assert to_multiset(typed_df) == to_multiset(
        [(k, v, True) for k, v in enumerate(values)] * 2
    )


def test_invalid_records_are_dropped_regardless_of_column_pruning(stage, landing):
    lines = [
        "1,a,1.5",
        "2,,2",
        '3,"",3',
        "x,b,4",
        "5,c",
        "6,d,6,extra",
        '7,"q,""r""",7',
        "8, e ,8",
        "",
    ]
    lines += [
        "9,toolong,9",
        "10,g,",
        "11,h,1.005",
        "12,i,99999999999",
        '13,"j"k,1',
        "END",
        '14,l,"1',
    ]
    deliver(landing, "feed1/dirty.csv", "\n".join(lines) + "\n")
    feed = make_feed(
        columns=declare_columns(k="NUMBER", v="VARCHAR(5)", n="NUMBER(12,2)")
    )
    valid_df = get_valid_rows(stage.records(feed), feed)

    expected = [
        (1, "a", Decimal("1.5")),
        (2, None, 2),
        (3, None, 3),
        (7, 'q,"r"', 7),
        (8, " e ", 8),
    ]
    assert to_multiset(valid_df.select("k", "v", "n")) == to_multiset(
        [*expected, (10, "g", None), (11, "h", Decimal("1.01"))]
    )
    assert (valid_df.count(), stage.records(feed).count()) == (7, 15)


def test_single_column_feed_drops_malformed_records(stage, landing):
    deliver(landing, "feed1/a.csv", 'a\n"b,c"\n""\nd,e\n"f"g\n')
    feed = make_feed(columns=declare_columns(k="STRING"))
    fields_df = parse_well_formed_records(stage.records(feed), feed).select("fields")
    assert to_multiset(fields_df) == to_multiset([(["a"],), (["b,c"],), ([None],)])


def test_source_path_is_matched_as_literal_prefix(stage, landing):
    matching_paths = ["out/[s]hop_1.csv", "out/[s]hop_a b+c%/2.csv"]
    for path in [*matching_paths, "out/shop_3.csv", "out/[s]hopfit.csv"]:
        deliver(landing, path, "1,a\n", T1)
    feed = make_feed(source_path="out/[s]hop_")

    assert to_multiset(stage.records(feed)) == to_multiset(
        (path, T1, "1,a") for path in matching_paths
    )
    files_by_path = {row.file_path: row for row in stage.files().collect()}
    assert (
        len(files_by_path) == 4 and files_by_path[matching_paths[1]].stored_bytes == 4
    )
    arrival = FileArrival(*files_by_path[matching_paths[1]][:4])
    assert to_multiset(stage.records(feed, [arrival])) == to_multiset(
        [(matching_paths[1], T1, "1,a")]
    )
    (landing / matching_paths[1]).unlink()
    assert to_multiset(stage.records(feed, [arrival])) == to_multiset(
        [(matching_paths[1], T1, None)]
    )
    assert stage.records(make_feed(source_path="nowhere/")).count() == 0


def test_reads_hidden_files_but_skips_marker_and_temporary_files(stage, landing):
    data_paths = ["feed1/_a.csv", "feed1/.b", "feed1/_day/c.csv"]
    for path in [
        *data_paths,
        "feed1/_SUCCESS",
        "feed1/.d.crc",
        "feed1/e._COPYING_",
        "feed1/_temporary/f",
    ]:
        deliver(landing, path, "\ufeff1,a")
    deliver(landing, "feed1/empty", "")
    assert to_multiset(stage.records(make_feed())) == to_multiset(
        (path, T0, "1,a") for path in data_paths
    )
    assert stage.file_count(make_feed()) == len(stage.unannounced()) == 4


def test_format_determines_compression_and_mismatch_raises(stage, landing):
    deliver(landing, "feed1/gzipped.csv", "1,a\n")
    deliver(landing, "feed2/plain.csv", "1,a\n")
    assert (
        stage.records(make_feed(format_name=GZIP_FORMAT)).first().record_text == "1,a"
    )
    for feed in (make_feed(1), make_feed(2, format_name=GZIP_FORMAT)):
        with pytest.raises(Exception, match=r"\.csv cannot be read"):
            get_valid_rows(stage.records(feed), feed).collect()


@pytest.mark.parametrize("width", [1, 2, 3])
def test_record_framing_matches_brute_force_regardless_of_chunking(width):
    rng = random.Random(width)
    framer = RecordFramer(FORMATS[QUOTED_FORMAT], width)
    for _ in range(5000):
        text = (
            "".join(
                rng.choices(
                    ["a", ",", '"', '""', ',"', '"\n', "\n", "\r\n"],
                    k=rng.randrange(20),
                )
            )
            + "\n"
        )
        for chunks in ([text], re.findall("[^\n]*\n", text)):
            assert sum(framer.records(iter(chunks)), []) == bruteforce.split_records(
                text, ",", True, width
            ), text


def test_large_files_are_split_and_archived_in_order(spark, landing):
    lines = ["k,v", *[f'{k},"v"' for k in range(2000)]]
    deliver(landing, "feed1/large.csv", "\n".join(lines) + "\n")
    feed = make_feed(format_name=QUOTED_FORMAT[:-1] + "1")
    stage = FolderStage(spark, {"IN": str(landing)}, multiline=False, block_bytes=1000)
    assert stage.records(feed).rdd.getNumPartitions() > 3
    assert stage.records(feed).count() == 2000
    archive_df = stage.archive([feed, make_feed(2, source_path="feed1/l")])
    assert to_multiset(archive_df) == to_multiset(
        ("feed1/large.csv", "IN", T0, *line) for line in enumerate(lines, 1)
    )


@pytest.mark.parametrize("name", [QUOTED_FORMAT, PLAIN_WITH_HEADER, GZIP_WITH_HEADER])
def test_restored_records_match_archive_for_arbitrary_content(spark, tmp_path, name):
    rng = random.Random(3)
    tokens = [
        "a",
        ",",
        ",",
        '"',
        '"',
        '""',
        '"x\n"',
        "\n",
        "\r",
        " ",
        "\t",
        "\\",
        "#",
        *"\x00\x85\ufeff",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(20_000)]
    rows = [
        (f"feed1/{i % 2}.csv", "IN", T1, i // 2 + 1, text)
        for i, text in enumerate(texts)
    ]
    create_local_df(spark, rows, ARCHIVE_SCHEMA).write.parquet(
        str(tmp_path / "archive")
    )
    archive_stage = ArchiveStage(spark, str(tmp_path / "archive"))
    feed = make_feed(format_name=name, columns=declare_columns(k="STRING", v="STRING"))

    restored_stage = RestoredStage(spark, str(tmp_path / "files")).restore(
        archive_stage.table(), [feed]
    )
    assert len(list(tmp_path.glob("files/*/*/kind=csv/part=*"))) == 3

    def collect_parsed_records(stage):
        typed_df = cast_records(stage.records(feed), feed)
        return to_multiset(
            row if row[IS_VALID] else row[2:] for row in typed_df.collect()
        )

    assert collect_parsed_records(restored_stage) == collect_parsed_records(
        archive_stage
    )


def test_restored_file_matches_original_bytes(spark, tmp_path):
    texts = ["K,V", '1,"a\nb"\r', "", "2,c"]
    rows = [
        ("feed1/a.csv.gz", "IN", T1, record_number, text)
        for record_number, text in enumerate(texts, 1)
    ]
    archive_df = create_local_df(spark, reversed(rows), ARCHIVE_SCHEMA)
    RestoredStage(spark, str(tmp_path)).restore(
        archive_df, [make_feed(format_name=GZIP_WITH_HEADER)]
    )
    (file,) = tmp_path.rglob("part-*.gz")
    assert gzip.decompress(file.read_bytes()).decode() == "\n".join(texts) + "\n"
