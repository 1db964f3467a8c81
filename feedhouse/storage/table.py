"""A Parquet table with atomic commits, based on versioned manifest files.

Plain Parquet has no MERGE, and overwriting a path while reading from it destroys the data. Rows are
therefore always written to a new folder, and a small manifest then lists the folders that make up
the table. A failed or unpublished write leaves the table unchanged.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedhouse.frames import create_empty_df
from feedhouse.operators.conform import cast_to_schema
from feedhouse.storage.catalog import publish_folders
from feedhouse.storage.filesystem import FileSystem, escape_glob

CommitMetadata = Mapping[str, Any]


class KeyRange(NamedTuple):
    """A folder's bounds on the column `key`, from `low` (inclusive) to `end` (exclusive)."""

    key: str
    low: int
    end: int


@dataclass(frozen=True)
class Draft:
    """Written data that can be published: a set of folders, each with an optional key range."""

    schema: StructType
    folders: Mapping[str, KeyRange | None] = field(default_factory=dict)


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    rows: Draft | None = None
    marks: CommitMetadata = field(default_factory=dict)
    totals: CommitMetadata = field(default_factory=dict)


class Table:
    """A table stored under `folder` that supports concurrent readers and a single writer.

    Each commit can include `marks`: metadata, such as the last batch applied, that is stored
    atomically with the rows. A restarted job reads it to recover its progress. A commit can also
    include `totals`: statistics, such as a row count, that unlike marks are reset by the next commit.

    `seed` is existing Parquet data used as the table's initial contents; it is read in place and never
    modified. `view` is the name of a catalog view that exposes the table's current rows to SQL users.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        seed: str | None = None,
        view: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.view = view
        self._seed = seed
        self._files = FileSystem(spark, folder)
        self._known: _Manifest | None = None
        self._written_here: set[str] = set()

    def exists(self) -> bool:
        return self._pointer().rows is not None

    @property
    def schema(self) -> StructType:
        return self._rows().schema

    @property
    def marks(self) -> CommitMetadata:
        return self._pointer().marks

    @property
    def totals(self) -> CommitMetadata:
        return self._pointer().totals

    @property
    def folders(self) -> Mapping[str, KeyRange | None]:
        return self._rows().folders

    def has_files(self) -> bool:
        """Return whether the table has any data folders, without running a Spark job."""
        return self.exists() and bool(self._rows().folders)

    def read(self, draft: Draft | None = None) -> DataFrame:
        """Read `draft` if given, otherwise the current version, which stays readable across one more commit."""
        draft = draft or self._rows()
        if not draft.folders:
            return create_empty_df(self.spark, draft.schema)
        return self.spark.read.schema(draft.schema).parquet(
            *map(escape_glob, draft.folders)
        )

    def create(self, schema: StructType) -> "Table":
        """Create an empty table if it does not exist."""
        return self if self.exists() else self.publish(Draft(schema.toNullable()))

    def replace(self, df: DataFrame, marks: CommitMetadata | None = None) -> "Table":
        """Overwrite the table's schema and rows. `df` may be derived from the table itself."""
        return self.publish(self.draft(df), marks=marks)

    def reload(self, df: DataFrame) -> "Table":
        """Overwrite the table's rows, preserving its column order and types."""
        return self.replace(self.in_own_types(df))

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> "Table":
        """Append `df` without rewriting existing rows, creating the table if needed."""
        return self.publish(self.draft(self.in_own_types(df)), append=True, marks=marks)

    def in_own_types(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the table's column order and types, or return it unchanged if the table does not exist."""
        return cast_to_schema(df, self.schema) if self.exists() else df

    def draft(self, df: DataFrame) -> Draft:
        """Write `df` to an uncommitted folder, where it can be validated before it is published."""
        folder = f"{self.folder}/{uuid.uuid4().hex}"
        self._written_here.add(folder)
        df.write.parquet(folder)
        return Draft(df.schema.toNullable(), {folder: None})

    def parts(self, df: DataFrame, partition_column: str) -> dict[str, str]:
        """Write `df` partitioned by `partition_column`, without committing, and return the folders by value."""
        parent = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.partitionBy(partition_column).parquet(parent)
        names = self._files.names(f"{escape_glob(parent)}/{partition_column}=*")
        folders = {name.partition("=")[2]: f"{parent}/{name}" for name in names}
        self._written_here.update(folders.values())
        return folders

    def publish(
        self,
        *drafts: Draft,
        append: bool = False,
        marks: CommitMetadata | None = None,
        totals: CommitMetadata | None = None,
    ) -> "Table":
        """Atomically commit `drafts`, replacing the table's rows or, if `append` is set, adding to them."""
        previous = self._pointer()
        old_folders = previous.rows.folders if previous.rows else {}
        folders = dict(old_folders) if append else {}
        for draft in drafts:
            folders |= draft.folders
        schema = drafts[-1].schema
        metadata = {
            "marks": {**previous.marks, **(marks or {})},
            "totals": totals or {},
        }
        content = json.dumps(
            {"schema": schema.jsonValue(), "ranges": folders, **metadata}
        )
        self._files.create_text(self._pointer_path(previous.version + 1), content)
        self._known = _parse_manifest(previous.version + 1, content)
        if self.view:
            publish_folders(self.spark, self.view, folders, schema)
        self._remove_written(self._written_here - {*old_folders, *folders})
        return self

    def discard(self, draft: Draft) -> None:
        """Delete a draft that will not be published."""
        self._remove_written(set(draft.folders))

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and uncommitted writes, including any write still in progress."""
        parents = {
            folder.rpartition("/")[0]
            for folder in self.folders
            if folder.startswith(f"{self.folder}/")
        }
        patterns = {parent: "*=*" for parent in parents} | {self.folder: "[^_]*"}
        all_folders = [
            f"{parent}/{name}"
            for parent, pattern in patterns.items()
            for name in self._files.names(f"{escape_glob(parent)}/{pattern}")
        ]
        return sorted(set(all_folders) - parents - set(self.folders))

    def _remove_written(self, folders: set[str]) -> None:
        # Only delete folders written by this instance.
        for folder in folders & self._written_here:
            self._files.remove_folder(folder)
            self._written_here.remove(folder)

    def _rows(self) -> Draft:
        current_data = self._pointer().rows
        if current_data is None:
            raise FileNotFoundError(f"There is no table at {self.folder}.")
        return current_data

    def _pointer(self) -> _Manifest:
        if self._known is None or self._files.exists(
            self._pointer_path(self._known.version + 1)
        ):
            self._known = self._stored_pointer() or self._seed_pointer() or _Manifest()
        return self._known

    def _pointer_path(self, version: int) -> str:
        return f"{self.folder}/_pointer/{version:012d}.json"

    def _stored_pointer(self) -> _Manifest | None:
        name = self._files.last_name(f"{escape_glob(self.folder)}/_pointer/*.json")
        if name is None:
            return None
        version = int(name.removesuffix(".json"))
        return _parse_manifest(
            version, self._files.read_text(self._pointer_path(version))
        )

    def _seed_pointer(self) -> _Manifest | None:
        if self._seed is None or not FileSystem(self.spark, self._seed).exists(
            self._seed
        ):
            return None
        schema = self.spark.read.parquet(escape_glob(self._seed)).schema
        return _Manifest(rows=Draft(schema, {self._seed: None}))


def _parse_manifest(version: int, content: str) -> _Manifest:
    manifest = json.loads(content)
    if any(manifest.get("folders", {}).values()):
        raise ValueError(
            "This table leaves single files out of its folders. Compact it with feedhouse 0.1 first."
        )
    ranges = manifest["ranges" if "ranges" in manifest else "folders"]
    folders = {
        folder: KeyRange(*bounds) if bounds else None
        for folder, bounds in ranges.items()
    }
    data = Draft(StructType.fromJson(manifest["schema"]), folders)
    return _Manifest(version, data, manifest["marks"], manifest.get("totals", {}))
