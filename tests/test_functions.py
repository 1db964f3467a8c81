"""Tests for record splitting, declared type conversion and timestamp arithmetic."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from feedhouse.frames import create_local_df
from feedhouse.functions import clock
from feedhouse.functions.declared_types import declare_columns, parse_type
from feedhouse.functions.delimited import is_valid_fast_path, split_record
from feedhouse.functions.sqltext import quote, text_literal
from tests import bruteforce
from tests.support import settings

FIELD_CASES_BY_TYPE = {
    "NUMBER(4,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "+007": Decimal(7),
        "99.994": Decimal("99.99"),
        **dict.fromkeys(["99.995", "100", "1,5", " 1", "1\n", "NaN", "NULL", "\u0661"]),
    },
    "NUMBER(18,0)": {
        "2.5": 3,
        "9" * 18: 10**18 - 1,
        "0" * 50 + "1": 1,
        "1" + "0" * 18: None,
    },
    "NUMBER": {"9" * 38: Decimal("9" * 38), "9" * 39: None},
    "BIGINT": {str(2**63 - 1): 2**63 - 1, str(2**63): None},
    "DOUBLE": {"1.5e3": 1500.0, "Infinity": None},
    "double precision": {"-12e-3": -0.012, "25:61:00": None},
    "TIME(9)": {
        "23:59:59": "23:59:59.000000",
        "01:02:03.123456789": "01:02:03.123456",
        "24:00:00": None,
    },
    "BINARY(2)": {"00fF": b"\x00\xff", **dict.fromkeys(["abc", "010203", "0x"])},
    "CHAR(1)": {"\U0001f4e6": "\U0001f4e6", " ": " ", "a ": None, "e\u0301": None},
    "BOOLEAN": {"TRUE": True, "False": False, "1": None},
    "DATE": {
        "2020-02-29": date(2020, 2, 29),
        **dict.fromkeys(["2021-02-29", "2020", "0000-01-01"]),
    },
    "TIMESTAMP_NTZ(9)": {
        "2020-03-08 02:30:00.123456999": datetime(2020, 3, 8, 2, 30, 0, 123456),
        **dict.fromkeys(["2020-01-01 24:00:00", "2020-01-01 00:00:60", "2020-01-01"]),
    },
}


@pytest.mark.parametrize(
    ("delimiter", "quoted"), [(",", True), ("|", True), ("|", False)]
)
def test_split_record_matches_reference_for_all_short_records(spark, delimiter, quoted):
    alphabet = f'a"{delimiter}\n\r'
    records = [
        ("".join(chars),)
        for length in range(7)
        for chars in product(alphabet, repeat=length)
    ]
    df = create_local_df(spark, records, "record string")
    for row in df.selectExpr(
        "record", f"{split_record('record', delimiter, quoted)} AS fields"
    ).collect():
        assert row.fields == bruteforce.split(row.record, delimiter, quoted), row.record


def test_split_record_preserves_long_quoted_field(spark):
    text = 'x",\n' * 200_000
    df = create_local_df(
        spark, [('1,"' + text.replace('"', '""') + '"',)], "record string"
    )
    assert df.selectExpr(split_record("record", ",", True)).first()[0] == ["1", text]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_field_casts_to_declared_type_or_null(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        for declaration, expected in FIELD_CASES_BY_TYPE.items():
            df = create_local_df(spark, [(text,) for text in expected], "field string")
            converted_df = df.selectExpr(
                "field", parse_type(declaration).from_field("field")
            )
            assert dict(converted_df.collect()) == expected


@pytest.mark.parametrize("declaration", ["TIMESTAMP_LTZ", "TIMESTAMP_TZ(9)"])
def test_timestamp_uses_explicit_offset_or_session_time_zone(spark, declaration):
    utc_hour_by_zone = {
        "": 5,
        "Z": 10,
        "+09:00": 1,
        " -0300": 13,
        "+19:00": None,
        " Tokyo": None,
    }
    df = create_local_df(spark, [(zone,) for zone in utc_hour_by_zone], "zone string")
    timestamp_expr = parse_type(declaration).from_field(
        "concat('1970-01-01 10:00:00', zone)"
    )
    with settings(spark, {"spark.sql.session.timeZone": "+05:00"}):
        assert (
            dict(
                df.selectExpr(
                    "zone", f"unix_seconds({timestamp_expr}) / 3600"
                ).collect()
            )
            == utc_hour_by_zone
        )


@pytest.mark.parametrize(
    "declaration", ["NUMBER(2,1)", "NUMBER(2,2)", "NUMBER(2,0)", "VARCHAR(2)", "DATE"]
)
def test_fast_path_never_accepts_invalid_records(spark, declaration):
    records = [
        "".join(chars)
        for length in range(7)
        for chars in product('9-.",', repeat=length)
    ]
    records += [
        f"1900-{month:02}-{day:02}," for month in range(14) for day in range(33)
    ]
    is_valid = is_valid_fast_path(
        "record", ",", True, [parse_type(declaration), parse_type("CHAR(1)")]
    )
    accepted_rows = (
        create_local_df(spark, [(text,) for text in records], "record string")
        .filter(is_valid)
        .collect()
    )

    assert len(accepted_rows) >= (365 if declaration == "DATE" else 10)
    for (record,) in accepted_rows:
        first_field, second_field = bruteforce.split(record, ",", True)
        bruteforce.convert_field(first_field, declaration)
        bruteforce.convert_field(second_field, "CHAR(1)")


@pytest.mark.parametrize(
    "declaration",
    [
        None,
        "",
        "NUMBR(12,2)",
        "NUMBER(39,0)",
        "NUMBER(2,3)",
        "DATE(1)",
        "INT); DROP TABLE t",
    ],
)
def test_unknown_types_are_rejected(declaration):
    assert parse_type(declaration) is None
    with pytest.raises(ValueError, match="unknown type"):
        declare_columns(column=declaration)


def test_sql_quoting_preserves_special_characters(spark):
    text = "a`b.'c\\' --"
    row = spark.range(1).selectExpr(f"{text_literal(text)} AS {quote(text)}").first()
    assert row.asDict() == {text: text}


def test_intervals_are_start_inclusive_and_ignore_dst(spark):
    expected_ends = {
        datetime(2020, 1, 1, 5, 30): datetime(2020, 1, 1, 5, 40),
        datetime(2020, 1, 1, 5, 29, 59, 999999): datetime(2020, 1, 1, 5, 30),
        datetime(2020, 3, 8, 2, 25): datetime(2020, 3, 8, 2, 30),
        datetime(1969, 12, 31, 23, 41): datetime(1969, 12, 31, 23, 50),
    }
    df = create_local_df(spark, [(ts,) for ts in expected_ends], "time timestamp_ntz")
    assert (
        dict(df.select("time", clock.interval_end(F.col("time"))).collect())
        == expected_ends
    )
