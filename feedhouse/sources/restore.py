"""Restore archived records as CSV files, so that loads can run on them as they do in production."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from feedhouse.frames import create_empty_df, union_all
from feedhouse.functions.delimited import is_empty, is_self_contained
from feedhouse.parallel import parallel_map
from feedhouse.sources.csv_files import RecordScan
from feedhouse.sources.feeds import Feed
from feedhouse.sources.routing import IS_DATA, FeedRouter
from feedhouse.sources.stages import (
    RECORD_SCHEMA,
    FileArrival,
    Stage,
    read_file_stream,
    in_files_of,
    drop_empty_records,
)
from feedhouse.storage.filesystem import FileSystem, escape_glob

# Part size grows with the record number, so small files still span several tasks and large ones avoid many tiny parts.
_PART_NUMBER_SQL = "floor(sqrt(greatest(record_no - 1, 0) / 2400))"

# Matches paths that, once escaped, are valid folder names on every file system and not hidden from Spark.
_IS_PORTABLE_PATH = r"""file_path RLIKE '\\A[A-Za-z0-9][ -~]*[A-Za-z0-9]\\z'
    AND (octet_length(file_path) * 3 <= 240 OR length(regexp_replace(file_path, '[^A-Za-z0-9_.-]', '%00')) <= 240)"""
_OUTPUT_LINE_SQL = r"""CASE WHEN NOT in_file THEN to_json(struct(file_path AS path, record_text))
    WHEN skip_header AND opens_part AND record_no <> 1
    THEN concat(header, '\n', record_text)
    ELSE record_text END"""
_PARTITION_SCHEMA = "part bigint, modified_at timestamp_ntz, file_path string"

# For up to this many feeds, push path filters down to the scan so it can skip unrelated files.
_MAX_PUSHDOWN_FEEDS = 32


class RestoredStage(Stage):
    """A stage of CSV files under `folder`, restored from archived records.

    Each file is restored in its feed's format, gzipped if required, and split into moderately sized
    part files so that large files can be written and read in parallel. Each part starts with a
    header if the format has one. The original path and arrival time are stored as partition values,
    since object stores would not otherwise preserve them.

    Records that cannot round-trip through CSV, such as one whose unclosed quote would consume the
    next record, are written to JSON sidecar files and read together with the CSV files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._files = FileSystem(spark, folder)
        self.folder = self._files.qualified(folder)

    def restore(self, archive_df: DataFrame, feeds: Iterable[Feed]) -> "RestoredStage":
        """Restore the files of the readable `feeds` from `archive_df`, appending them to this stage."""
        feeds_by_codec: dict[str, list[Feed]] = {}
        for feed in feeds:
            if feed.readable:
                feeds_by_codec.setdefault(_get_codec(feed), []).append(feed)
        parallel_map(
            self.spark,
            lambda codec: self._write(archive_df, feeds_by_codec[codec], codec),
            feeds_by_codec,
        )
        return self

    def records(
        self, feed: Feed, files: Sequence[FileArrival] | None = None
    ) -> DataFrame:
        dfs = []
        for kind, scan in (("csv", _scan_files), ("aside", _scan_sidecar_files)):
            folder = self._folder(feed, kind)
            if files is None:
                paths = [folder] if self._files.exists(folder) else []
            else:
                paths = [file.uri for file in files if file.uri.startswith(folder)]
            if paths:
                dfs.append(
                    scan(
                        self.spark.read.option("basePath", folder),
                        feed,
                        list(map(escape_glob, paths)),
                    )
                )
        return union_all(dfs) if dfs else create_empty_df(self.spark, RECORD_SCHEMA)

    def stream(self, feed: Feed) -> DataFrame:
        csv_path, sidecar_path = (
            escape_glob(self._made_folder(feed, kind)) for kind in ("csv", "aside")
        )
        records_df = _scan_files(self.spark.readStream, feed, csv_path)
        return records_df.unionByName(
            _scan_sidecar_files(self.spark.readStream, feed, sidecar_path)
        )

    def arrivals(self, feed: Feed | None = None) -> DataFrame:
        """Stream new files, reported under the feed's source path. Files are stored per feed, so `feed` is required."""
        if feed is None:
            raise ValueError("Restored files can only be followed feed by feed.")
        part_files_df = read_file_stream(
            self.spark, self._made_folder(feed, "csv").rpartition("/")[0]
        )
        modified_at = F.url_decode(
            F.regexp_extract("path", "/modified_at=([^/]+)/[^/]+/[^/]+$", 1)
        )
        return part_files_df.select(
            F.lit(feed.stage_name).alias("stage_name"),
            F.lit(feed.source_path).alias("file_path"),
            modified_at.cast("timestamp_ntz").alias("modified_at"),
            F.col("path").alias("uri"),
        )

    def _write(self, archive_df: DataFrame, feeds: list[Feed], codec: str) -> None:
        if len(feeds) <= _MAX_PUSHDOWN_FEEDS:
            archive_df = archive_df.filter(reduce(or_, map(in_files_of, feeds)))
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))

        router = FeedRouter(feeds)
        blank_line_sql = f"record_no <> 1 AND {is_empty('record_text')}"
        self_contained_sql = router.by_dialect(is_self_contained, otherwise="false")
        records_df = router.route(archive_df).withColumns(
            {
                "in_file": F.expr(
                    f"{_IS_PORTABLE_PATH} AND ({blank_line_sql} OR {self_contained_sql})"
                ),
                "part": F.expr(_PART_NUMBER_SQL),
            }
        )

        # File creation dominates write time for small files, so fix the partition count to keep small inputs parallel.
        partition_keys = [
            "data_ingestion_id",
            "file_path",
            "modified_at",
            "part",
            "in_file",
        ]
        repartitioned_df = records_df.repartition(num_partitions, *partition_keys)
        is_first_in_part = (
            F.row_number().over(
                Window.partitionBy(*partition_keys).orderBy("record_no")
            )
            == 1
        )
        # Look up headers after the shuffle to avoid shuffling the feed's column names with every record.
        headers = {
            feed.id: feed.format.delimiter.join(feed.column_names) for feed in feeds
        }
        header = F.create_map(*map(F.lit, chain.from_iterable(headers.items())))[
            F.col("data_ingestion_id")
        ]
        lines_df = (
            repartitioned_df.withColumn("opens_part", is_first_in_part)
            .filter(f"in_file OR {IS_DATA}")
            .withColumn("header", header)
            .selectExpr(
                "data_ingestion_id AS feed",
                "if(in_file, 'csv', 'aside') AS kind",
                "part",
                "modified_at",
                "if(in_file, file_path, 'any') AS file_path",
                f"{_OUTPUT_LINE_SQL} AS line",
            )
        )
        writer = lines_df.write.mode("append").partitionBy(*lines_df.columns[:-1])
        writer.text(f"{self.folder}/{codec}", compression=codec)

    def _folder(self, feed: Feed, kind: str) -> str:
        return f"{self.folder}/{_get_codec(feed)}/feed={feed.id}/kind={kind}"

    def _made_folder(self, feed: Feed, kind: str) -> str:
        self._files.make_folder(folder := self._folder(feed, kind))
        return folder


def _scan_files(
    reader: DataFrameReader | DataStreamReader, feed: Feed, paths: str | list[str]
) -> DataFrame:
    scan = RecordScan(feed.format, len(feed.columns))
    df = reader.options(**scan.options).csv(
        paths, f"{scan.schema}, {_PARTITION_SCHEMA}"
    )
    return drop_empty_records(df.select("file_path", "modified_at", scan.record_text))


def _scan_sidecar_files(
    reader: DataFrameReader | DataStreamReader, feed: Feed, paths: str | list[str]
) -> DataFrame:
    df = reader.json(paths, f"path string, record_text string, {_PARTITION_SCHEMA}")
    return df.select(F.col("path").alias("file_path"), "modified_at", "record_text")


def _get_codec(feed: Feed) -> str:
    return "gzip" if feed.format.gzip else "none"
