"""Versioned Parquet tables with atomic commits.

Spark cannot safely overwrite a table that it is reading. Every write is therefore staged in a new folder,
validated, and then committed by writing a numbered manifest that lists the table's folders. A failed job
leaves the previous version current. Each table supports one writer at a time.

    <root>/<table>/_versions/0000000007.json
    <root>/<table>/load=<id>/[<partition date>=<date>/ or listener_bucket=<number>/]part-*.parquet
"""

import copy
import json
import math
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import lru_cache
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playledger.model.tables import TABLES, Table
from playledger.operators.constraints import (
    ConstraintViolation,
    first_violated_rule,
    select_table_columns,
    with_violation,
)
from playledger.operators.pruning import (
    build_time_filter,
    build_date_filter,
    dates_to_spans,
)
from playledger.sources.archive import read_export
from playledger.sources.files import HadoopFileSystem, ManagedFolder

# Target bucket size for tables bucketed by listener. The bucket count is recomputed on every full overwrite.
BUCKET_BYTES = 64 * 2**20
MIN_BUCKETS = 8
_BUCKET_COLUMN = "listener_bucket"

# Partition values: dates for a date-partitioned table, or bucket numbers for a table bucketed by listener.
Partitions = Collection[date] | Collection[int]


def listener_bucket(num_buckets: int) -> Column:
    """Return the hash bucket of each row's `listener_id`."""
    return F.pmod(F.xxhash64(F.col("listener_id").cast("bigint")), F.lit(num_buckets))


class TableVersion(NamedTuple):
    """Manifest for one version of a table. Version 0 means the table does not exist yet."""

    number: int = 0
    folders: Sequence[str] = ()
    # The subset of `folders` appended by this version.
    appended: Sequence[str] = ()
    # Path of the external Parquet export that the table was created from.
    export: str | None = None
    # Row count, or None if it cannot be derived from the writes so far.
    rows: int | None = 0
    # For a derived table: the last source table version applied to it.
    absorbed: int = 0
    # Number of listener buckets, or 0 if the table is not bucketed.
    buckets: int = 0


class Store:
    """Reads and writes the tables under one root folder. A table that does not exist reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._earlier_jobs: tuple[Callable[[], object], ...] = ()
        self._latest_seen: dict[str, int] = {}
        self._written: dict[str, ManagedFolder] = {}
        # Written files are immutable, so manifests and scans (including their file listings) are safe to cache.
        self._read_text = lru_cache(maxsize=32)(self._files.read_text)
        self._scan = lru_cache(maxsize=32)(self._new_scan)

    def after(self, wait_for_job: Callable[[], object]) -> Self:
        """Return a copy of this store that commits only after the given upstream job has succeeded."""
        dependent_store = copy.copy(self)
        dependent_store._earlier_jobs = (*self._earlier_jobs, wait_for_job)
        return dependent_store

    def settled(self) -> Self:
        """Wait for the upstream jobs registered with `after`, so that their commits are visible."""
        for wait_for_job in self._earlier_jobs:
            wait_for_job()
        return self

    def path(self, table: Table, relative_path: str = "") -> str:
        return f"{self.root}/{table.name}/{relative_path}"

    def version(self, table: Table, number: int | None = None) -> TableVersion:
        """Return the manifest for version `number`, defaulting to the current version."""
        number = self._latest(table) if number is None else number
        if number == 0:
            return TableVersion()
        return TableVersion(
            **json.loads(self._read_text(self._version_path(table, number)))
        )

    def exists(self, table: Table) -> bool:
        return self.version(table).number > 0

    def count(self, table: Table) -> int:
        """Return the row count from the manifest, falling back to a scan if it is not recorded."""
        row_count = self.version(table).rows
        return self.read(table).count() if row_count is None else row_count

    def dates(self, table: Table) -> list[date]:
        """Return the sorted partition dates of a date-partitioned table."""
        return sorted(
            {
                date.fromisoformat(_parse_partition_value(folder))
                for folder in self.version(table).folders
            }
        )

    def size(self, table: Table, parts: Partitions | None = None) -> int:
        """Return the total size in bytes of the files that `read` opens."""
        version = self.version(table)
        export_bytes = (
            HadoopFileSystem(self.spark, version.export).size(version.export)
            if version.export
            else 0
        )
        return export_bytes + sum(
            self._files.size(self.path(table, name))
            for name in _filter_partition_folders(version.folders, parts)
        )

    def read(
        self, table: Table, parts: Partitions | None = None, since: int = 0
    ) -> DataFrame:
        """Read a snapshot of the current version; later writes are not visible.

        `parts` prunes the scan to those partitions and filters any export to their time ranges. `since` excludes
        the files already present in that version.
        """
        version = self.version(table)
        base_version = self.version(table, since)
        df = self._scan(
            table,
            _filter_partition_folders(
                sorted(set(version.folders) - set(base_version.folders)), parts
            ),
        )
        if version.export in (None, base_version.export):
            return df
        export_df = read_export(self.spark, version.export, table)
        if parts is not None:
            export_df = export_df.filter(
                build_time_filter(table.time, dates_to_spans(parts))
                & build_date_filter(table.partition_date, parts)
            )
        return df.unionByName(export_df)

    def read_appended(
        self, table: Table, after: int, until: int | None = None
    ) -> DataFrame:
        """Read the rows appended between versions `after` (exclusive) and `until` (inclusive, current by default)."""
        until = self.version(table).number if until is None else until
        versions = (
            self.version(table, number) for number in range(after + 1, until + 1)
        )
        return self._scan(
            table, tuple(folder for version in versions for folder in version.appended)
        )

    def register_views(self, tables: Sequence[Table] = TABLES) -> None:
        """Register each table's current snapshot as a temporary view for `spark.sql`."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def create_if_absent(self, table: Table) -> None:
        if not self.exists(table):
            self.settled()._publish(table, TableVersion())

    def create_from_export(
        self, table: Table, export_path: str, rows: int | None = None
    ) -> None:
        """Create a table from an external Parquet export, which is read in place and never modified.

        A table with a time column is counted up front from the Parquet footers, so later loads need not count it.
        """
        if rows is None and table.time:
            rows = read_export(self.spark, export_path, table).count()
        self.settled()._publish(
            table,
            TableVersion(),
            export=HadoopFileSystem(self.spark, export_path).absolute(export_path),
            rows=rows,
        )

    def append(self, table: Table, rows: DataFrame, unique: bool = False) -> int:
        """Append rows and return their count, creating the table if needed. The caller must ensure the keys are new.

        Set `unique` if `rows` is already deduplicated by key, to skip the uniqueness check and its shuffle.
        """
        base_version = self.version(table)
        folders, row_count = self._stage_checked(
            table, rows, base_version.buckets, unique
        )
        if row_count or base_version.number == 0:
            total_rows = (
                None if base_version.rows is None else base_version.rows + row_count
            )
            self._publish(
                table,
                base_version,
                folders=[*base_version.folders, *folders],
                appended=folders,
                rows=total_rows,
            )
        return row_count

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        parts: Partitions | None = None,
        unchanged_rows: DataFrame | None = None,
        absorbed: int | None = None,
        unique: bool = False,
    ) -> int:
        """Overwrite the table, or only the partitions in `parts`. `rows` may be derived from the table itself.

        Existing rows with other keys can be passed as `unchanged_rows` to retain them without revalidation.
        """
        base_version = self.version(table)
        retained_folders = _get_retained_folders(base_version, parts)
        num_buckets = base_version.buckets
        if table.by_listener and parts is None:
            num_buckets = max(MIN_BUCKETS, math.ceil(self.size(table) / BUCKET_BYTES))
        folders, row_count = self._stage_checked(
            table, rows, num_buckets, unique, unchanged_rows
        )
        changes = {
            "folders": [*retained_folders, *folders],
            "export": None,
            "rows": None if retained_folders else row_count,
            "buckets": num_buckets,
        }
        self._publish(
            table,
            base_version,
            **changes,
            absorbed=base_version.absorbed if absorbed is None else absorbed,
        )
        return row_count

    def rewrite(
        self,
        table: Table,
        verify: Callable[[DataFrame, DataFrame], None],
        dates: Collection[date] | None = None,
        repartition: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Rewrite the stored rows, distributed by `repartition` and sorted in access order.

        The rewrite is committed unless `verify(old_rows, new_rows)` raises.
        """
        base_version = self.version(table)
        retained_folders = _get_retained_folders(base_version, dates)
        df = self.read(table, dates)
        with self._staging(table) as staging_folder:
            folders = self._write(
                table,
                repartition(df),
                staging_folder,
                table.partition_date,
                table.access_order or table.key,
            )
            verify(df, self._scan(table, folders))
        self._publish(
            table,
            base_version,
            folders=[*retained_folders, *folders],
            export=None,
            buckets=0,
        )

    def discard_superseded(self, table: Table) -> None:
        """Delete folders written by this store instance that the table's current version no longer references."""
        referenced_paths = {
            self.path(table, folder) for folder in self.version(table).folders
        }
        for path in [
            path
            for path in list(self._written)
            if path.startswith(self.path(table)) and path not in referenced_paths
        ]:
            self._written.pop(path).discard()

    def _latest(self, table: Table) -> int:
        """Find the latest version number. Versions are contiguous, so exponential search avoids a directory listing."""
        number = self._latest_seen.get(table.name, 0)
        step = 1
        while step:
            if self._files.exists(self._version_path(table, number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        self._latest_seen[table.name] = number
        return number

    def _new_scan(self, table: Table, folders: tuple[str, ...]) -> DataFrame:
        if not folders:
            null_columns = ", ".join(
                f"cast(null as {data_type}) as {name}"
                for name, data_type in table.columns.items()
            )
            return self.spark.sql(f"select {null_columns} where false")
        reader = self.spark.read.schema(f"{table.schema}, load string").option(
            "basePath", self.path(table)
        )
        return reader.parquet(
            *(self.path(table, folder) for folder in folders)
        ).selectExpr(*table.columns)

    def _stage_checked(
        self,
        table: Table,
        rows: DataFrame,
        num_buckets: int,
        unique: bool,
        unchanged_rows: DataFrame | None = None,
    ) -> tuple[tuple[str, ...], int]:
        """Stage, count and validate rows in a single pass. Raise `ConstraintViolation` if a table constraint fails."""
        observation = Observation()
        rows = select_table_columns(rows, table)
        flagged = (
            rows.withColumn("fault", first_violated_rule(table))
            if unique
            else with_violation(rows, table)
        )
        if unchanged_rows is not None:
            flagged = flagged.unionByName(unchanged_rows, allowMissingColumns=True)
        if num_buckets:
            flagged = flagged.withColumn(_BUCKET_COLUMN, listener_bucket(num_buckets))
        if partition_column := _BUCKET_COLUMN if num_buckets else table.partition_date:
            flagged = _rebalance_partitions(flagged, partition_column)
        observed = flagged.observe(
            observation, F.count("*").alias("count"), F.min("fault").alias("fault")
        )
        with self._staging(table) as staging_folder:
            folders = self._write(
                table,
                observed.drop("fault"),
                staging_folder,
                partition_column,
                table.key,
            )
            metrics = observation.get
            if metrics["fault"]:
                raise ConstraintViolation(
                    f"rows for {table.name} break the rule '{metrics['fault']}'"
                )
            if not metrics["count"]:
                staging_folder.discard()
                return (), 0
            return folders, metrics["count"]

    @contextmanager
    def _staging(self, table: Table) -> Iterator[ManagedFolder]:
        """Yield a new staging folder, deleting it if the `with` block or an upstream job fails."""
        staging_folder = self._files.new_folder(self.path(table), "load=")
        try:
            yield staging_folder
            self.settled()
        except Exception:
            staging_folder.discard()
            raise

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        staging_folder: ManagedFolder,
        partition_column: str | None,
        sort_columns: Sequence[str],
    ) -> tuple[str, ...]:
        """Write sorted Parquet files, partitioned by `partition_column` if given, and return the folder names."""
        partition_columns = [partition_column] if partition_column else []
        time_order = [F.desc(table.time)] if table.time else []
        rows.sortWithinPartitions(
            *partition_columns, *time_order, *sort_columns
        ).write.partitionBy(*partition_columns).parquet(staging_folder.path)
        folders = (
            self._files.partitions(staging_folder)
            if partition_column
            else [staging_folder]
        )
        self._written.update((folder.path, folder) for folder in folders)
        return tuple(folder.name for folder in folders)

    def _publish(
        self,
        table: Table,
        base_version: TableVersion,
        appended: Sequence[str] = (),
        **changes,
    ) -> None:
        """Commit the version after `base_version`. Fails if a concurrent writer has already committed it."""
        new_version = base_version._replace(
            number=base_version.number + 1, appended=appended, **changes
        )
        self._files.create_text(
            self._version_path(table, new_version.number),
            json.dumps(new_version._asdict()),
        )

    def _version_path(self, table: Table, number: int) -> str:
        return self.path(table, f"_versions/{number:010d}.json")


def _rebalance_partitions(rows: DataFrame, partition_column: str) -> DataFrame:
    """Repartition to avoid small files. AQE also splits large partitions, but stateful streams disable it."""
    aqe_enabled = (
        rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return (
        rows.hint("rebalance", partition_column)
        if aqe_enabled
        else rows.repartition(partition_column)
    )


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _filter_partition_folders(
    folders: Sequence[str], parts: Partitions | None
) -> tuple[str, ...]:
    partition_values = set(map(str, parts or ()))
    return tuple(
        folder
        for folder in folders
        if parts is None or _parse_partition_value(folder) in partition_values
    )


def _get_retained_folders(
    version: TableVersion, replaced_partitions: Partitions | None
) -> list[str]:
    if replaced_partitions is not None and version.export:
        raise ValueError(
            "single dates cannot be replaced while the table reads from an export; compact it first"
        )
    return sorted(
        set(version.folders)
        - set(_filter_partition_folders(version.folders, replaced_partitions))
    )
