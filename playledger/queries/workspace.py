"""Temporary stores for running a job against an archive without modifying it."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from playledger.model.tables import (
    ARTIST_GENRES,
    LISTENING_HISTORY,
    TOP_ARTISTS,
    TOP_TRACKS,
    Table,
)
from playledger.scratch import new_folder
from playledger.sources.archive import archive_path
from playledger.sources.catalog import CatalogStore
from playledger.sources.store import Store

# Tables stored in an archive alongside the feeds.
ARCHIVED_TABLES = (LISTENING_HISTORY, ARTIST_GENRES, TOP_TRACKS, TOP_ARTISTS)

# Default run times: the last minute of a day with a scheduled ranking refresh, and the start of the next day.
RANKING_RUN_TIME = datetime(2024, 4, 8, 23, 59, tzinfo=UTC)
ORDINARY_RUN_TIME = datetime(2024, 4, 9, tzinfo=UTC)


def create_empty_store(spark: SparkSession) -> Store:
    """Create a store with no tables."""
    return Store(spark, new_folder(spark, "store"))


def create_store_from_archive(
    spark: SparkSession, archive: str, *tables: Table
) -> Store:
    """Create a store with the given tables initialized from the archive, without copying data."""
    store = create_empty_store(spark)
    for table in tables:
        store.create_from_export(table, archive_path(archive, table.name))
    return store


@contextmanager
def named(store: Store) -> Iterator[CatalogStore]:
    """Yield a `CatalogStore` that registers the store's tables in a temporary database, dropped on exit."""
    database = f"playledger_{uuid.uuid4().hex}"
    try:
        yield CatalogStore(store.spark, store.root, database)
    finally:
        store.spark.sql(f"drop database if exists {database} cascade")
