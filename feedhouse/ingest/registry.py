"""Read, add, pause and remap feeds in the warehouse's control tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.frames import create_empty_df, create_local_df
from feedhouse.functions.clock import moment, utc_now
from feedhouse.functions.declared_types import DeclaredColumn, declare_columns
from feedhouse.sources.feeds import (
    HEADER_SCHEMA,
    MAPPING_SCHEMA,
    Feed,
    find_feed_by_name,
    parse_key_columns,
    parse_load_mode,
    read_feeds,
)
from feedhouse.storage.updates import highest_id
from feedhouse.storage.warehouse import CONFIG, Warehouse

FEED_ID = "data_ingestion_id"


class InvalidFeed(ValueError):
    """Raised when a feed or mapping is rejected because it could never be loaded."""


class FeedRegistry:
    """Manages the `feed_header` and `feed_mapping` tables in the config layer.

    Nothing is cached, so changes made here or by another process take effect on the next run.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._header = warehouse.table(CONFIG, "feed_header")
        self._mapping = warehouse.table(CONFIG, "feed_mapping")

    def feeds(self) -> list[Feed]:
        """Return all feeds in ascending id order."""
        return (
            read_feeds(self._header.read(), self._mappings())
            if self._header.exists()
            else []
        )

    def scheduled_feeds(self) -> list[Feed]:
        """Return the feeds eligible to run: those that are active and have a known load type."""
        return [feed for feed in self.feeds() if feed.scheduled]

    def add(
        self,
        name: str,
        *,
        stage_name: str,
        source_path: str,
        file_format: str,
        destination: str,
        columns: Mapping[str, str],
        load_type: str = "FULL",
        keys: Sequence[str] = (),
        active: bool = True,
    ) -> int:
        """Add a feed and return its id. `columns` maps names to declared types, in field order."""
        if find_feed_by_name(self.feeds(), name):
            raise InvalidFeed(f"There is already a feed named {name}.")
        # Skip ids used by orphaned mapping rows so a new feed cannot inherit those rows.
        feed_id = (
            max(highest_id(self._header, FEED_ID), highest_id(self._mapping, FEED_ID))
            + 1
        )
        keys_csv, now = ",".join(keys) or None, utc_now()
        load_config = (
            parse_load_mode(load_type),
            parse_key_columns(keys_csv),
            _parse_columns(columns),
        )
        if problem := Feed(
            feed_id,
            name,
            stage_name,
            source_path,
            destination,
            file_format,
            *load_config,
        ).problem:
            raise InvalidFeed(f"{name}: {problem.value}")

        header = {
            FEED_ID: feed_id,
            "data_ingestion_name": name,
            "source_path": source_path,
            "destination_path": destination,
            "stage_name": stage_name,
            "file_format_name": file_format,
            "load_type": load_type,
            "unique_key_columns": keys_csv,
            "is_active": active,
            "created_at": now,
            "updated_at": now,
        }
        # Write the mapping first so a concurrent loader never sees the feed without it.
        self.remap(feed_id, columns)
        self._header.append(create_local_df(self._spark, [header], HEADER_SCHEMA))
        return feed_id

    def set_active(self, feed_id: int, active: bool) -> None:
        """Pause or resume a feed."""
        is_target_feed = F.col(FEED_ID) == feed_id
        updates = {"is_active": F.lit(active), "updated_at": moment(utc_now())}
        columns = {
            name: F.when(is_target_feed, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
        self._header.replace(self._header.read().withColumns(columns))

    def remap(self, feed_id: int, columns: Mapping[str, str]) -> None:
        """Replace a feed's mapping. `columns` maps names to declared types, in field order."""
        _parse_columns(columns)
        now = utc_now()
        last_id = highest_id(self._mapping, "data_ingestion_mapping_id")
        rows = [
            (last_id + ordinal, feed_id, ordinal, name, declared_type, True, now, now)
            for ordinal, (name, declared_type) in enumerate(columns.items(), 1)
        ]
        other_mappings_df = self._mappings().filter(~F.col(FEED_ID).eqNullSafe(feed_id))
        self._mapping.replace(
            other_mappings_df.unionByName(
                create_local_df(self._spark, rows, MAPPING_SCHEMA)
            )
        )

    def _mappings(self) -> DataFrame:
        if not self._mapping.exists():
            return create_empty_df(self._spark, MAPPING_SCHEMA)
        return self._mapping.read()


def _parse_columns(columns: Mapping[str, str]) -> tuple[DeclaredColumn, ...]:
    try:
        return declare_columns(**columns)
    except ValueError as error:
        raise InvalidFeed(str(error)) from error
