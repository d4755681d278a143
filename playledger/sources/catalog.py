"""Registers stored tables in the Spark catalog, so sessions can query them without using the store API.

Each table is exposed as a permanent view over the folders of its current version. Views are replaced
atomically, so readers only see complete versions.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from playledger.model.tables import TABLES, Table
from playledger.sources.store import Store, TableVersion

_PLAYED_AT_MICROS_SQL = "unix_micros(played_at_utc)"
# Expressions for the derived columns, which an export may lack. They do not depend on the session time zone.
_DERIVED_SQL = {
    "duration_min": "duration_ms / 60000",
    "played_at_minute_utc": f"timestamp_micros({_PLAYED_AT_MICROS_SQL} - pmod({_PLAYED_AT_MICROS_SQL}, 60000000))",
    "played_at_hour_utc": f"timestamp_micros({_PLAYED_AT_MICROS_SQL} - pmod({_PLAYED_AT_MICROS_SQL}, 3600000000))",
    "played_at_date_utc": "date_from_unix_date(cast(floor(unix_seconds(played_at_utc) / 86400) as int))",
}


class CatalogStore(Store):
    """A store that exposes its nine tables as `<database>.<table>` views and refreshes them after every write."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        super().__init__(spark, root)
        if not database.isidentifier():
            raise ValueError(f"{database!r} is no name for a database")
        self.database = database
        location = self._files.absolute(f"{self.root}/_catalog/{database}")
        spark.sql(
            f"create database if not exists {database} location {_quote_sql_string(location)}"
        )
        # Views can be missing or stale if a writer stopped before updating them or did not use the catalog.
        for table in TABLES:
            view_name = self.name(table)
            if not spark.catalog.tableExists(view_name) or spark.catalog.getTable(
                view_name
            ).description != self._label(table):
                self._show(table, self._folders_sql(table))

    def name(self, table: Table) -> str:
        return f"{self.database}.{table.name}"

    def pinned_name(self, table: Table, version_number: int | None = None) -> str:
        """Return the name of the catalog table that `pin` creates for a version, by default the current one."""
        return (
            f"{self.name(table)}_version_{self.version(table, version_number).number}"
        )

    def pin(self, table: Table) -> None:
        """Serve the current version through an external catalog table, which unlike a view can store statistics.

        Each folder is registered as a partition, so no data is copied. The next write drops the external table.
        """
        version = self.version(table)
        pinned_table = self.pinned_name(table)
        if version.export:
            raise ValueError(
                "a table that reads from an export cannot be pinned; compact it first"
            )
        partitions = [
            dict(segment.split("=") for segment in folder.split("/"))
            for folder in version.folders
        ]
        partition_columns = list(partitions[0]) if partitions else ["load"]
        columns = dict.fromkeys(partition_columns, "string") | dict(table.columns)
        self.spark.sql(
            f"create table if not exists {pinned_table} ({', '.join(map(' '.join, columns.items()))}) using parquet"
            f" partitioned by ({', '.join(partition_columns)}) location {_quote_sql_string(self._location(table))}"
        )
        specs = (
            ", ".join(
                f"{column} = {_quote_sql_string(value)}"
                for column, value in partition.items()
            )
            for partition in partitions
        )
        if partitions_sql := " ".join(f"partition ({spec})" for spec in specs):
            self.spark.sql(
                f"alter table {pinned_table} add if not exists {partitions_sql}"
            )
        self._show(table, f"select {', '.join(table.columns)} from {pinned_table}")

    def _publish(
        self,
        table: Table,
        previous_version: TableVersion,
        appended: Sequence[str] = (),
        **changes,
    ) -> None:
        super()._publish(table, previous_version, appended, **changes)
        if table in TABLES:
            self._show(table, self._folders_sql(table))
            self.spark.sql(
                f"drop table if exists {self.pinned_name(table, previous_version.number)}"
            )

    def _show(self, table: Table, query: str) -> None:
        self.spark.sql(
            f"create or replace view {self.name(table)} comment {_quote_sql_string(self._label(table))} as {query}"
        )

    def _label(self, table: Table) -> str:
        return f"version {self.version(table).number} of {self._location(table)}"

    def _location(self, table: Table) -> str:
        return self._files.absolute(self.path(table))

    def _folders_sql(self, table: Table) -> str:
        version = self.version(table)
        location = self._location(table)
        queries = []
        if version.folders:
            relation = _format_parquet_identifier(
                location + "/{" + ",".join(version.folders) + "}"
            )
            queries.append(
                f"select {_build_casts_sql(table, {})} from {relation} with (basePath = {_quote_sql_string(location)})"
            )
        if version.export:
            queries.append(
                f"select {_build_casts_sql(table, _DERIVED_SQL)} from {_format_parquet_identifier(version.export)}"
            )
        return (
            " union all ".join(queries)
            or f"select {_build_casts_sql(table, dict.fromkeys(table.columns, 'null'))} where false"
        )


def _build_casts_sql(table: Table, column_exprs: dict[str, str]) -> str:
    return ", ".join(
        f"cast({column_exprs.get(name, name)} as {data_type}) as {name}"
        for name, data_type in table.columns.items()
    )


def _format_parquet_identifier(path: str) -> str:
    return "parquet.`" + path.replace("`", "``") + "`"


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
