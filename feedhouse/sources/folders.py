"""Stages backed by folders of CSV files, used as landing zones in production."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime, timedelta

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse.frames import create_empty_df, create_local_df, union_all
from feedhouse.functions.clock import from_micros
from feedhouse.operators.joins import skew_aware_join
from feedhouse.scratch import materialize
from feedhouse.sources.archive import ARCHIVE_SCHEMA
from feedhouse.sources.feeds import Feed
from feedhouse.sources.framing import BLOCK_BYTES, RecordFramer
from feedhouse.sources.stages import (
    ARRIVAL_SCHEMA,
    RECORD_SCHEMA,
    FileArrival,
    Stage,
    UnknownStageError,
    read_file_stream,
    in_files_of,
    raise_unreadable_file_sql,
    drop_empty_records,
)
from feedhouse.storage.filesystem import FileSystem
from feedhouse.workers import resolve_arrow_path

# Non-data files created by Hadoop writers: success markers, checksums and in-progress files.
IGNORED_FILES_PATTERN = r"(?:^|/)(?:_SUCCESS$|\.[^/]*\.crc$|_temporary/)|\._COPYING_$"

_FILES_SCHEMA = f"{ARRIVAL_SCHEMA}, stored_bytes bigint"


class FolderStage(Stage):
    """Stages backed by folders of CSV files, on any file system supported by both Spark and `pyarrow.fs`.

    `folders` maps stage names to URIs. Files whose path matches `ignored` are skipped. `modified_at` is
    the file's modification time in UTC. See `RecordFramer` for `multiline` and `block_bytes`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folders: Mapping[str, str],
        multiline: bool = True,
        *,
        block_bytes: int = BLOCK_BYTES,
        ignored: str = IGNORED_FILES_PATTERN,
    ):
        self.spark = spark
        self._folders = dict(folders)
        self._multiline = multiline
        self._block_bytes = block_bytes
        self._ignored = ignored

    def files(self, feed: Feed | None = None) -> DataFrame:
        """List the files of one feed, or of all stages, with their stored size, without reading them."""
        return self._frame(dict(self._listing(feed)))

    def file_count(self, feed: Feed) -> int:
        """Count the feed's files, including those with no records."""
        return sum(1 for _ in self._listing(feed))

    def arrivals(self, feed: Feed | None = None) -> DataFrame:
        if feed:
            return self._announced(feed.stage_name).filter(in_files_of(feed))
        return union_all(map(self._announced, sorted(self._folders)))

    def unannounced(self, feed: Feed | None = None) -> list[FileArrival]:
        return [
            file
            for file, size in self._listing(feed)
            if not size or re.search("(^|/)[_.]", file.file_path)
        ]

    def records(
        self, feed: Feed, files: Sequence[FileArrival] | None = None
    ) -> DataFrame:
        file_sizes = (
            dict(self._listing(feed))
            if files is None
            else self._present_sizes(feed, files)
        )
        if not file_sizes:
            return create_empty_df(self.spark, RECORD_SCHEMA)
        return _select_data_records(self._read(feed, file_sizes), feed)

    def stream(self, feed: Feed) -> DataFrame:
        num_partitions = self.spark.sparkContext.defaultParallelism
        return _select_data_records(
            self._framing(feed).read(self.arrivals(feed), num_partitions), feed
        )

    def archive(self, feeds: Iterable[Feed]) -> DataFrame:
        """Read the files of the readable `feeds` into a DataFrame with `ARCHIVE_SCHEMA` for auditing.

        A file shared by several feeds is read in the first feed's format. An unreadable file raises an error.
        """
        dfs, seen_files = [], set()
        for feed in feeds:
            if feed.readable and (
                file_sizes := {
                    f: size for f, size in self._listing(feed) if f not in seen_files
                }
            ):
                dfs.append(
                    self._read(feed, file_sizes).withColumn(
                        "stage_name", F.lit(feed.stage_name)
                    )
                )
                seen_files.update(file_sizes)
        if not dfs:
            return create_empty_df(self.spark, ARCHIVE_SCHEMA)
        record_text = F.expr(
            f"coalesce(record_text, {raise_unreadable_file_sql('file_path')})"
        )
        return _with_record_numbers(
            materialize(
                union_all(dfs).withColumn("record_text", record_text), "archive"
            )
        )

    def _read(self, feed: Feed, sizes: Mapping[FileArrival, int]) -> DataFrame:
        """Read with one task per `block_bytes` of input, but at least one per file up to the default parallelism."""
        min_tasks = min(len(sizes), self.spark.sparkContext.defaultParallelism)
        return self._framing(feed).read(
            self._frame(sizes),
            max(min_tasks, -(-sum(sizes.values()) // self._block_bytes)),
        )

    def _framing(self, feed: Feed) -> RecordFramer:
        return RecordFramer(
            feed.format, len(feed.columns), self._multiline, self._block_bytes
        )

    def _frame(self, sizes: Mapping[FileArrival, int]) -> DataFrame:
        return create_local_df(
            self.spark, [(*file, size) for file, size in sizes.items()], _FILES_SCHEMA
        )

    def _listing(self, feed: Feed | None) -> Iterator[tuple[FileArrival, int]]:
        prefix = feed.source_path if feed else ""
        for stage_name in [feed.stage_name] if feed else self._folders:
            folder = self._folder(stage_name)
            file_system, root = resolve_arrow_path(folder)
            parent = f"{root}/{prefix}".rpartition("/")[0]
            if file_system.get_file_info(parent).type != pyarrow.fs.FileType.Directory:
                continue
            for info in file_system.get_file_info(
                pyarrow.fs.FileSelector(parent, recursive=True)
            ):
                path = info.path[len(root) + 1 :]
                if (
                    info.is_file
                    and path.startswith(prefix)
                    and not re.search(self._ignored, path)
                ):
                    modified_at = datetime(1970, 1, 1) + timedelta(
                        milliseconds=info.mtime_ns // 1_000_000
                    )
                    yield FileArrival(
                        stage_name, path, modified_at, f"{folder}/{path}"
                    ), info.size

    def _present_sizes(
        self, feed: Feed, files: Sequence[FileArrival]
    ) -> dict[FileArrival, int]:
        """Fetch current file sizes, since files may have been replaced or deleted after discovery."""
        file_system, root = resolve_arrow_path(self._folder(feed.stage_name))
        file_infos = file_system.get_file_info(
            [f"{root}/{file.file_path}" for file in files]
        )
        return {file: info.size or 0 for file, info in zip(files, file_infos)}

    def _announced(self, stage_name: str) -> DataFrame:
        folder = self._folder(stage_name)
        files_df = read_file_stream(self.spark, folder).select(
            F.lit(stage_name).alias("stage_name"),
            F.substr("path", F.lit(len(folder) + 2)).alias("file_path"),
            from_micros(F.unix_micros("modificationTime")).alias("modified_at"),
            F.col("path").alias("uri"),
            F.col("length").alias("stored_bytes"),
        )
        return files_df.filter(~F.col("file_path").rlike(self._ignored))

    def _folder(self, stage_name: str) -> str:
        if stage_name not in self._folders:
            raise UnknownStageError(
                f"No folder is configured for the stage {stage_name}."
            )
        return FileSystem(self.spark, self._folders[stage_name]).qualified(
            self._folders[stage_name]
        )


def _select_data_records(records_df: DataFrame, feed: Feed) -> DataFrame:
    if feed.format.skip_header:
        records_df = records_df.filter("NOT (block = 0 AND place <=> 1)")
    return drop_empty_records(records_df.drop("block", "place"))


def _with_record_numbers(df: DataFrame) -> DataFrame:
    """Number each file's records from 1, offsetting in-block positions by the record count of preceding blocks."""
    file_keys = ["stage_name", "file_path"]
    block_keys = ["stage_name", "file_path", "block"]
    running_count = F.sum("count").over(Window.partitionBy(*file_keys).orderBy("block"))
    offsets_df = (
        df.groupBy(*block_keys)
        .count()
        .select(*block_keys, (running_count - F.col("count")).alias("offset"))
    )
    return skew_aware_join(df, offsets_df, block_keys).selectExpr(
        "file_path",
        "stage_name",
        "modified_at",
        "place + offset AS record_no",
        "record_text",
    )
