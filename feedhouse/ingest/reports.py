"""Ingestion reports for data suppliers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from feedhouse.frames import create_local_df
from feedhouse.ingest.loads import Outcome
from feedhouse.sources.folders import FolderStage

_SCHEMA = """
    data_ingestion_id bigint, load_status string, files_read bigint, source_count bigint,
    skipped_count bigint, destination_count bigint
"""


def build_ingestion_report(
    stage: FolderStage, outcomes: Iterable[Outcome]
) -> DataFrame:
    """Summarize a run over all files in `stage`: files read and rows loaded, skipped and stored per feed."""
    rows = []
    for outcome in outcomes:
        feed = outcome.load.feed
        file_count = 0 if outcome.error else stage.file_count(feed)
        counts = outcome.source_count, outcome.skipped_count, outcome.destination_count
        rows.append((feed.id, outcome.status, file_count, *counts))
    return create_local_df(stage.spark, rows, _SCHEMA)
