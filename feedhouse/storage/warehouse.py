"""Access to the layers and tables of a warehouse environment."""

import hashlib
import re
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedhouse.scratch import new_scratch_path
from feedhouse.storage.catalog import create_database
from feedhouse.storage.filesystem import FileSystem, escape_glob
from feedhouse.storage.snapshot import CONTROL_TABLES, table_path
from feedhouse.storage.table import Table

CONFIG = "config"
STAGING = "staging"
RAW = "raw"
BASE = "base"
REPORTING = "reporting"


class Warehouse:
    """The tables stored under `<root>/<environment>/<layer>/<name>`. Environments are fully isolated.

    If `catalog` is given, every table outside the staging layer is also published as the view
    `<catalog>_<environment>_<layer>.<name>`. If `snapshot` is given, the control tables and raw
    tables are seeded from that snapshot folder, which is never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        environment: str = "dev",
        *,
        catalog: str | None = "feedhouse",
        snapshot: str | None = None,
    ):
        self.spark = spark
        self.root = FileSystem(spark, root).qualified(root)
        self.environment = environment
        self.folder = f"{self.root}/{_sanitize_identifier(environment)}"
        self._catalog = catalog
        self._snapshot = snapshot
        self._tables: dict[tuple[str, str], Table] = {}
        self._databases: set[str] = set()
        self._lock = threading.Lock()

    @classmethod
    def sandbox(
        cls,
        spark: SparkSession,
        snapshot: str,
        environment: str = "dev",
        *,
        views: bool = False,
    ) -> "Warehouse":
        """Open an isolated warehouse in scratch space, seeded from a snapshot without copying data."""
        catalog = f"sandbox_{uuid.uuid4().hex[:12]}" if views else None
        root = new_scratch_path(spark, "sandbox")
        return cls(spark, root, environment, catalog=catalog, snapshot=snapshot)

    def reopened(self) -> "Warehouse":
        """Return a new instance of this warehouse with no cached state, as after a process restart."""
        return Warehouse(
            self.spark,
            self.root,
            self.environment,
            catalog=self._catalog,
            snapshot=self._snapshot,
        )

    def table(self, layer: str, name: str) -> Table:
        """Return a table in a layer. The table need not exist yet, and names are case-insensitive."""
        key = (_sanitize_identifier(layer), _sanitize_identifier(name))
        with self._lock:
            if key not in self._tables:
                self._tables[key] = self._open(*key)
            return self._tables[key]

    def table_names(self, layer: str) -> list[str]:
        """Return the names of the tables that have been written in a layer."""
        folders = FileSystem(self.spark, self.root).names(
            f"{escape_glob(self.folder)}/{layer}/*"
        )
        return [name for name in folders if self.table(layer, name).exists()]

    def destination(self, qualified_name: str) -> Table:
        """Return a feed's destination table, given as `LAYER.TABLE`."""
        layer, _, name = qualified_name.rpartition(".")
        return self.table(layer, name)

    def raw(self, name: str) -> DataFrame:
        """Read a table from the raw layer."""
        return self.table(RAW, name).read()

    def view_name(self, layer: str, name: str) -> str:
        """Return the qualified name of a view in `layer`, creating the layer's database if needed."""
        if self._catalog is None:
            raise ValueError("This warehouse was opened without a catalog name.")
        database = _sanitize_identifier(f"{self._catalog}_{self.environment}_{layer}")
        if database not in self._databases:
            create_database(
                self.spark,
                database,
                f"{self.folder}/_catalog/{_sanitize_identifier(layer)}",
            )
            self._databases.add(database)
        return f"`{database}`.`{_sanitize_identifier(name)}`"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.folder}/_checkpoints/{_sanitize_identifier(stream_name)}"

    def _open(self, layer: str, name: str) -> Table:
        seed = None
        if self._snapshot and (
            layer == RAW or (layer == CONFIG and name in CONTROL_TABLES)
        ):
            seed = table_path(self._snapshot, f"raw_{name}" if layer == RAW else name)
        view = (
            self.view_name(layer, name) if self._catalog and layer != STAGING else None
        )
        return Table(self.spark, f"{self.folder}/{layer}/{name}", seed=seed, view=view)


def _sanitize_identifier(name: str) -> str:
    """Convert a configured name to a safe folder and catalog identifier, avoiding collisions."""
    lowered = name.lower()
    if re.fullmatch(r"[a-z0-9][a-z0-9_]{0,99}", lowered):
        return lowered
    slug = re.sub(r"[^a-z0-9]+", "_", lowered)[:60]
    return f"x{hashlib.sha256(lowered.encode()).hexdigest()[:16]}_{slug}"
