"""Read plain and gzipped CSV files as raw, unparsed records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedhouse.functions.sqltext import text_literal
from feedhouse.sources.formats import CsvFormat


class RecordScan:
    """Settings that make Spark's CSV reader return raw records, each expected to have `width` fields.

    The reader decompresses files, skips headers and blank lines, and detects record boundaries,
    even when quoted fields span lines. However, it silently repairs malformed quoting and validates
    only the columns a query uses. Passing a schema with a different field count forces it to
    return each record's raw text, which is then validated in `feedhouse.sources.records`.

    Use this for files known to have no unclosed quotes, such as restored files. External files
    are read by `feedhouse.sources.framing`.
    """

    def __init__(self, file_format: CsvFormat, width: int):
        self._format = file_format
        self._fields = (
            ["first", "second"] if file_format.quoted and width == 1 else ["first"]
        )

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} string" for name in [*self._fields, "as_written"])

    @property
    def options(self) -> dict[str, str | bool]:
        quote = '"' if self._format.quoted else ""
        return {
            # For unquoted formats, use a separator that never occurs to avoid splitting records twice.
            "sep": self._format.delimiter if self._format.quoted else "\x01",
            "quote": quote,
            "escape": quote,
            "lineSep": "\n",
            "multiLine": self._format.quoted,
            "header": self._format.skip_header,
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "as_written",
        }

    @property
    def record_text(self) -> Column:
        """The raw record text, rebuilt from the parsed fields if the record matches the schema's field count."""
        if not self._format.quoted:
            return F.coalesce("as_written", "first", F.lit("")).alias("record_text")
        unquoted_pattern = text_literal(rf'\A[^"\n{self._format.delimiter}]+\z')
        fields_sql = ", ".join(
            f"""if({name} RLIKE {unquoted_pattern}, {name},
                   concat('"', replace(coalesce({name}, ''), '"', '""'), '"'))"""
            for name in self._fields
        )
        rebuilt_record_sql = (
            f"concat_ws({text_literal(self._format.delimiter)}, {fields_sql})"
        )
        return F.expr(f"coalesce(as_written, {rebuilt_record_sql}) AS record_text")
