"""Split incoming files into records, handling arbitrary file names and corrupt content.

Spark's built-in readers skip names that start with `_` or `.`, infer compression from the extension,
and lose the rest of a file after an unclosed quote. To avoid this, tasks open the files directly and
only detect record boundaries, a few megabytes at a time. Field parsing and casting run in the JVM.
"""

import gzip
import io
import logging
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.delimited import UNCLOSED_FIELD_PATTERN, field_pattern
from feedhouse.sources.formats import CsvFormat
from feedhouse.workers import resolve_arrow_path, ship_library

logger = logging.getLogger(__name__)

BLOCK_BYTES = 128 << 20

_CHUNK_BYTES = 4 << 20

# A quote that is still open after this many characters is treated as unclosed.
_MAX_RECORD_LENGTH = 64 << 20

_GZIP_MAGIC = b"\x1f\x8b"

_SCHEMA = "file_path string, modified_at timestamp_ntz, block bigint, place bigint, record_text string"


@dataclass(frozen=True)
class RecordFramer:
    """Splits files of a given format into records, each expected to have `width` fields.

    A record ends at the first line feed outside a quoted field. If it is unterminated or malformed,
    only its first line is emitted, as an invalid record, and reading resumes at the next line.

    Files are read in blocks of `block_bytes`, unless they are gzipped or their records may span lines.
    `multiline=False` assumes that no quoted field contains a line feed.
    """

    file_format: CsvFormat
    width: int
    multiline: bool = True
    block_bytes: int = BLOCK_BYTES

    @property
    def spans_lines(self) -> bool:
        return self.multiline and self.file_format.quoted

    @property
    def splittable(self) -> bool:
        return not (self.spans_lines or self.file_format.gzip)

    def read(self, files_df: DataFrame, num_partitions: int) -> DataFrame:
        """Read the files listed in `files_df`, including headers and blank lines.

        `files_df` must have `file_path`, `modified_at`, `uri` and `stored_bytes`. In the result, `block`
        is the block's starting byte offset and `place` is the record's 1-based position in that block.
        A file that is missing or cannot be decompressed ends with a row with null `record_text` and `place`.
        """
        ship_library(files_df.sparkSession)
        max_offset = (
            F.greatest(F.col("stored_bytes") - 1, F.lit(0))
            if self.splittable
            else F.lit(0)
        )
        block_offsets = F.explode(
            F.sequence(F.lit(0).cast("bigint"), max_offset, F.lit(self.block_bytes))
        )
        blocks_df = files_df.select(
            "file_path", "modified_at", block_offsets.alias("block"), "uri"
        )
        return blocks_df.repartition(num_partitions).mapInArrow(
            self._read_blocks, _SCHEMA
        )

    def records(self, chunks: Iterator[str]) -> Iterator[list[str]]:
        """Split text chunks into batches of records. Each chunk must end with a line feed."""
        if not self.spans_lines:
            yield from (chunk.split("\n")[:-1] for chunk in chunks)
            return
        separator = re.escape(self.file_format.delimiter)
        field = field_pattern(rf"[^{separator}\n]")
        well_formed_pattern = rf"(?:{field}{separator}){{{self.width - 1}}}{field}\r?"
        unclosed_pattern = (
            rf"(?:{field}{separator}){{0,{self.width - 1}}}{UNCLOSED_FIELD_PATTERN}\Z"
        )
        record_regex = re.compile(
            rf"({well_formed_pattern}|(?!{unclosed_pattern})[^\n]*+)\n|(.+)", re.DOTALL
        )

        remainder = ""
        for chunk in chunks:
            if len(remainder) > _MAX_RECORD_LENGTH:
                malformed_line, _, remainder = remainder.partition("\n")
                yield [malformed_line]
            matches = record_regex.findall(remainder + chunk)
            remainder = matches.pop()[1] if matches[-1][1] else ""
            yield [record for record, _ in matches]
        yield re.findall(rf"({well_formed_pattern}|[^\n]*+)\n", remainder)

    def _read_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            uri, position = block["uri"][0].as_py(), 1
            try:
                for records in self.records(
                    self._chunks(uri, block["block"][0].as_py())
                ):
                    yield _rows(
                        block, range(position, position + len(records)), records
                    )
                    position += len(records)
            except (FileNotFoundError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                logger.warning("%s cannot be read: %s", uri, error)
                yield _rows(block, [None], [None])

    def _chunks(self, uri: str, start: int) -> Iterator[str]:
        """Yield chunks of the lines that begin in the block at byte offset `start`."""
        file_system, path = resolve_arrow_path(uri)
        with io.BufferedReader(
            file_system.open_input_file(path), _CHUNK_BYTES
        ) as reader:
            if self.file_format.gzip:
                yield from _read_lines(gzip.GzipFile(fileobj=reader))
            elif start:
                reader.seek(start - 1)
                reader.readline()
                yield from _read_lines(reader, start + self.block_bytes)
            elif reader.peek().startswith(_GZIP_MAGIC):
                raise gzip.BadGzipFile("It is gzipped, but its format is not.")
            else:
                yield from _read_lines(
                    reader, self.block_bytes if self.splittable else None
                )


def _read_lines(source: BinaryIO, end: int | None = None) -> Iterator[str]:
    """Yield chunks of the lines that begin before byte offset `end`, adding a trailing line feed if missing."""
    while end is None or source.tell() < end:
        encoding = "utf-8" if source.tell() else "utf-8-sig"
        chunk = source.read(
            _CHUNK_BYTES if end is None else min(_CHUNK_BYTES, end - source.tell())
        )
        if not chunk:
            return
        if not chunk.endswith(b"\n"):
            chunk += source.readline().removesuffix(b"\n") + b"\n"
        yield chunk.decode(encoding, errors="replace")


def _rows(
    block: pa.RecordBatch,
    positions: Sequence[int | None],
    records: Sequence[str | None],
) -> pa.RecordBatch:
    metadata_columns = {
        name: pa.repeat(block[name][0], len(records))
        for name in ("file_path", "modified_at", "block")
    }
    record_columns = {
        "place": pa.array(positions, pa.int64()),
        "record_text": pa.array(records, pa.string()),
    }
    return pa.record_batch(metadata_columns | record_columns)
