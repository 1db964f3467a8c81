"""Export a snapshot of a live warehouse so audits and trial runs can work in isolation."""

from feedhouse.ingest.load_log import LoadLog
from feedhouse.ingest.registry import FeedRegistry
from feedhouse.parallel import parallel_map
from feedhouse.sources.folders import FolderStage
from feedhouse.storage.snapshot import table_path
from feedhouse.storage.warehouse import CONFIG, RAW, Warehouse


def export_snapshot(
    warehouse: Warehouse, stage: FolderStage, snapshot_dir: str
) -> None:
    """Write the control tables, the raw tables and an archive of the stages to a new directory."""
    tables = {
        name: warehouse.table(CONFIG, name).read()
        for name in ("feed_header", "feed_mapping")
    }
    tables["load_log"] = LoadLog(warehouse).rows()
    tables["stage_records"] = stage.archive(FeedRegistry(warehouse).feeds())
    tables |= {
        f"raw_{name}": warehouse.raw(name) for name in warehouse.table_names(RAW)
    }
    parallel_map(
        warehouse.spark,
        lambda name: tables[name].write.parquet(table_path(snapshot_dir, name)),
        tables,
    )
