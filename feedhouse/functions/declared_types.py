"""Column types as they are declared in mappings and table definitions, such as `NUMBER(12,2)`.

A value either fits its declared type or it does not: nothing is cut short to make it fit. The
conversions here give null for a misfit, so callers can tell one by a value that turned null.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from feedhouse.functions.sqltext import text_literal

_DECLARATION_PATTERN = re.compile(
    r"\s*(DOUBLE PRECISION|[A-Z_]+)\s*(?:\(\s*([0-9]+)\s*(?:,\s*([0-9]+)\s*)?\))?\s*"
)

# Supported type names, grouped by type family.
_DECIMAL_TYPE_NAMES = {"NUMBER", "NUMERIC", "DECIMAL"}
_INTEGER_TYPE_NAMES = {"INT", "INTEGER", "BIGINT", "SMALLINT", "TINYINT"}
_FLOAT_TYPE_NAMES = {"FLOAT", "DOUBLE", "DOUBLE PRECISION", "REAL"}
_STRING_TYPE_NAMES = {"VARCHAR", "STRING", "TEXT"}
_CHAR_TYPE_NAMES = {"CHAR", "CHARACTER"}
_TIMESTAMP_NTZ_TYPE_NAMES = {"TIMESTAMP_NTZ", "TIMESTAMP", "DATETIME"}
_TIMESTAMP_TZ_TYPE_NAMES = {"TIMESTAMP_LTZ", "TIMESTAMP_TZ"}
_BINARY_TYPE_NAMES = {"BINARY", "VARBINARY"}

_MAX_DECIMAL_PRECISION = 38
_MAX_LONG_PRECISION = 18

# Required input format for each type. Spark's casts alone would also accept padded
# numbers, "yes" as a boolean and a bare year as a date.
_NUMBER_PATTERN = r"[+-]?\d+(?:\.\d+)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?"
_TYPE_PATTERNS = {
    LongType: _NUMBER_PATTERN,
    DecimalType: _NUMBER_PATTERN,
    DoubleType: _NUMBER_PATTERN + r"(?:[eE][+-]?\d+)?",
    BooleanType: r"(?i:true|false)",
    DateType: _DATE_PATTERN,
    TimestampNTZType: f"{_DATE_PATTERN} {_TIME_PATTERN}",
    TimestampType: rf"{_DATE_PATTERN} {_TIME_PATTERN}(?: ?(?:Z|[+-]\d\d:?\d\d))?",
    BinaryType: r"(?:\p{XDigit}{2})++",
}

# Patterns for values that always cast successfully. The date pattern excludes 29 February.
_SAFE_DATE_PATTERN = r"[1-9]\d{3}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
_SAFE_TYPE_PATTERNS = {
    DoubleType: _TYPE_PATTERNS[DoubleType],
    BooleanType: _TYPE_PATTERNS[BooleanType],
    DateType: _SAFE_DATE_PATTERN,
    TimestampNTZType: f"{_SAFE_DATE_PATTERN} {_TIME_PATTERN}",
    TimestampType: rf"{_SAFE_DATE_PATTERN} {_TIME_PATTERN}(?:[+-](?:0\d|1[0-4]):[0-5]\d)?",
}


@dataclass(frozen=True)
class DeclaredType:
    """A Spark data type with an optional size limit that the Spark type cannot express.

    `limit` is the maximum number of code points for strings, bytes for binary values, or digits
    for integers stored as longs. Binary values are hex-encoded in source files. Timezone-aware
    timestamps are stored as instants; values without an offset use the session time zone.
    """

    spark_type: DataType
    limit: int | None = None

    def from_value(self, value: str) -> str:
        """Build SQL that casts `value` to this type, returning null if it is invalid."""
        target_type = self.spark_type.simpleString()
        if self.limit is None:
            return f"try_cast({value} AS {target_type})"
        if isinstance(self.spark_type, StringType | BinaryType):
            return f"if(length({value}) <= {self.limit}, CAST({value} AS {target_type}), NULL)"
        return (
            f"try_cast(try_cast({value} AS decimal({self.limit},0)) AS {target_type})"
        )

    def from_field(self, field: str) -> str:
        """Build SQL that parses a CSV field as this type, returning null if it is invalid."""
        if self.is_text:
            return self.from_value(field)
        pattern = text_literal(rf"\A{_TYPE_PATTERNS[type(self.spark_type)]}\z")
        value = f"unhex({field})" if isinstance(self.spark_type, BinaryType) else field
        return f"if({field} RLIKE {pattern}, {self.from_value(value)}, NULL)"

    def safe_spelling(self, char_class: str) -> str:
        """Return a conservative regex that matches nearly all valid values and no invalid ones.

        `char_class` is the regex character class allowed in string values.
        """
        if self.is_text:
            return (
                f"{char_class}*+"
                if self.limit is None
                else f"{char_class}{{0,{self.limit}}}+"
            )
        if isinstance(self.spark_type, BinaryType):
            return rf"(?:\p{{XDigit}}{{2}}){{0,{'' if self.limit is None else self.limit}}}+"
        if isinstance(self.spark_type, LongType):
            return rf"-?\d{{1,{min(self.limit, _MAX_LONG_PRECISION)}}}+"
        if isinstance(self.spark_type, DecimalType):
            scale = self.spark_type.scale
            integer_digits = self.spark_type.precision - scale
            return rf"-?(?=\d)\d{{0,{integer_digits}}}+(?:\.(?=\d)\d{{0,{scale}}}+)?"
        return _SAFE_TYPE_PATTERNS[type(self.spark_type)]

    @property
    def is_text(self) -> bool:
        return isinstance(self.spark_type, StringType)


@dataclass(frozen=True)
class TimeOfDay(DeclaredType):
    """A time of day truncated to microseconds. Stored as an hh:mm:ss.ffffff string, as Spark has no TIME type."""

    spark_type: DataType = StringType()

    def from_value(self, value: str) -> str:
        pattern = text_literal(rf"\A{_TIME_PATTERN}\z")
        return f"if({value} RLIKE {pattern}, concat(left({value}, 8), '.', rpad(substr({value}, 10), 6, '0')), NULL)"

    def from_field(self, field: str) -> str:
        return self.from_value(field)

    def safe_spelling(self, char_class: str) -> str:
        return _TIME_PATTERN

    @property
    def is_text(self) -> bool:
        return False


@dataclass(frozen=True)
class DeclaredColumn:
    """A lowercase column name and its declared type."""

    name: str
    type: DeclaredType


def parse_type(declaration: str | None) -> DeclaredType | None:
    """Parse a case-insensitive type declaration. Return None if the type is unsupported."""
    match = _DECLARATION_PATTERN.fullmatch((declaration or "").upper())
    if match is None:
        return None
    name = match[1]
    type_params = [int(param) for param in match.groups()[1:] if param is not None]

    if name in _DECIMAL_TYPE_NAMES:
        return _resolve_numeric_type(*type_params)
    if len(type_params) > 1:
        return None
    if name in _STRING_TYPE_NAMES:
        return DeclaredType(StringType(), type_params[0] if type_params else None)
    if name in _CHAR_TYPE_NAMES:
        return DeclaredType(StringType(), type_params[0] if type_params else 1)
    if name in _TIMESTAMP_NTZ_TYPE_NAMES:
        return DeclaredType(TimestampNTZType())
    if name in _TIMESTAMP_TZ_TYPE_NAMES:
        return DeclaredType(TimestampType())
    if name in _BINARY_TYPE_NAMES:
        return DeclaredType(BinaryType(), type_params[0] if type_params else None)
    if name == "TIME":
        return TimeOfDay()
    if type_params:
        return None
    if name in _INTEGER_TYPE_NAMES:
        return DeclaredType(LongType(), _MAX_LONG_PRECISION + 1)
    if name in _FLOAT_TYPE_NAMES:
        return DeclaredType(DoubleType())
    return {
        "BOOLEAN": DeclaredType(BooleanType()),
        "DATE": DeclaredType(DateType()),
    }.get(name)


def declare_columns(**declarations: str) -> tuple[DeclaredColumn, ...]:
    """Define a table's columns in order, as in `declare(id="NUMBER(18,0)", name="VARCHAR(50)")`."""
    columns = []
    for name, declaration in declarations.items():
        declared_type = parse_type(declaration)
        if declared_type is None:
            raise ValueError(f"Column {name} has the unknown type {declaration!r}.")
        columns.append(DeclaredColumn(name.lower(), declared_type))
    return tuple(columns)


def to_spark_schema(columns: Iterable[DeclaredColumn]) -> StructType:
    """Return the Spark schema used to store the declared columns."""
    return StructType(
        [StructField(column.name, column.type.spark_type) for column in columns]
    )


def _resolve_numeric_type(
    precision: int = _MAX_DECIMAL_PRECISION, scale: int = 0
) -> DeclaredType | None:
    if not (1 <= precision <= _MAX_DECIMAL_PRECISION and scale <= precision):
        return None
    if scale == 0 and precision <= _MAX_LONG_PRECISION:
        return DeclaredType(LongType(), precision)
    return DeclaredType(DecimalType(precision, scale))
