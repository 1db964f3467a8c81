"""File-level checks on a stage archive that do not require parsing records."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.frames import create_local_df
from feedhouse.operators.joins import skew_aware_join
from feedhouse.scratch import materialize
from feedhouse.sources.feeds import MAX_CONTROL_ROWS, Feed
from feedhouse.sources.routing import join_feeds

# Take four 15-hex-digit parts from each SHA-256 digest, so that each part fits in a signed long.
_FINGERPRINT_PARTS = 4
_HEX_DIGITS_PER_PART = 15


def list_files(archive_df: DataFrame, header_df: DataFrame) -> DataFrame:
    """List every file with its uncompressed size, one row per matching feed.

    A file that matches no feed has a single row with a null feed id.
    """
    files_df = _files(
        archive_df, F.sum(F.octet_length("record_text") + 1).alias("text_bytes")
    )
    feeds_df = header_df.select("data_ingestion_id", "stage_name", "source_path")
    if feeds_df.count() <= MAX_CONTROL_ROWS:
        feeds_df = F.broadcast(feeds_df)
    return join_feeds(files_df, feeds_df, "left").select(
        "stage_name",
        "file_path",
        "data_ingestion_id",
        "modified_at",
        "records",
        "text_bytes",
    )


def find_config_errors(archive_df: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Return each feed's first configuration error, if any, with its pending file and record counts."""
    rows = [
        (f.id, f.stage_name, f.source_path, f.problem and f.problem.name.lower())
        for f in feeds
    ]
    schema = "data_ingestion_id bigint, stage_name string, source_path string, problem string"
    feeds_df = create_local_df(archive_df.sparkSession, rows, schema)
    pending_df = (
        join_feeds(_files(archive_df), F.broadcast(feeds_df))
        .groupBy("data_ingestion_id")
        .agg(
            F.count("*").alias("waiting_files"),
            F.sum("records").alias("waiting_records"),
        )
    )
    errors_df = feeds_df.select("data_ingestion_id", "problem")
    return errors_df.join(pending_df, "data_ingestion_id", "left").fillna(0)


def find_duplicate_files(archive_df: DataFrame) -> DataFrame:
    """Find files whose records duplicate an earlier, differently named file in the same stage.

    Files are compared by a 240-bit fingerprint: each record is hashed with its record number using SHA-256,
    and each digest part is summed per file. Sums are order-independent, so a file can span partitions.
    """
    digest = F.sha2(F.concat_ws(":", "record_no", "record_text"), 256)
    part_sums = [
        F.expr(
            f"sum(CAST(conv(substr(digest, {start}, {_HEX_DIGITS_PER_PART}), 16, 10) AS decimal(38,0)))"
        )
        for start in range(
            1, _FINGERPRINT_PARTS * _HEX_DIGITS_PER_PART, _HEX_DIGITS_PER_PART
        )
    ]
    fingerprints_df = _files(
        archive_df.withColumn("digest", digest),
        F.array(*part_sums).alias("fingerprint"),
    )
    files_df = materialize(fingerprints_df, "fingerprints")

    join_keys = ["stage_name", "records", "fingerprint"]
    original_path = F.min(F.struct("modified_at", "file_path"))["file_path"].alias(
        "original_path"
    )
    return (
        skew_aware_join(
            files_df, files_df.groupBy(*join_keys).agg(original_path), join_keys
        )
        .filter("file_path <> original_path")
        .select("stage_name", "file_path", "original_path", "records")
    )


def _files(archive_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    return archive_df.groupBy("stage_name", "file_path").agg(
        F.max("modified_at").alias("modified_at"),
        F.count("*").alias("records"),
        *agg_exprs,
    )
