"""Full-scan table statistics, stored in the catalog so that every session's optimizer can use them.

Statistics are tied to one table version, so the optimizer never sees stale values. It uses row counts and column
statistics in sessions that set `spark.sql.cbo.enabled`.
"""

import json

from pyspark.sql import DataFrame

from playledger.model.tables import Table
from playledger.plans.compaction import compact
from playledger.sources.catalog import CatalogStore

_REPORT_SCHEMA = """table_name string, column_name string, row_count bigint, null_count bigint, distinct_count bigint,
    min_value string, max_value string, optimizer_rows bigint"""


def update_statistics(store: CatalogStore, table: Table) -> None:
    """Compute statistics in a single full scan. A table still backed by an export is compacted first."""
    if store.version(table).export:
        compact(store, table)
    store.pin(table)
    columns = ", ".join(table.columns)
    store.spark.sql(
        f"analyze table {store.pinned_name(table)} compute statistics for columns {columns}"
    )


def optimizer_rows(df: DataFrame) -> int | None:
    """Return the optimizer's row count estimate in the DataFrame's own session, or None if unavailable."""
    # Estimates use the active session's configuration, so temporarily activate the DataFrame's session.
    jvm_session_class = df.sparkSession._jvm.org.apache.spark.sql.SparkSession
    previous_session = jvm_session_class.active()
    jvm_session_class.setActiveSession(df.sparkSession._jsparkSession)
    try:
        estimate = df._jdf.queryExecution().optimizedPlan().stats().rowCount()
    finally:
        jvm_session_class.setActiveSession(previous_session)
    return int(str(estimate.get())) if estimate.isDefined() else None


def read_catalog_statistics(store: CatalogStore, table: Table) -> DataFrame:
    """Return one row per column with the catalog statistics and optimizer row estimate seen by a new session.

    No data files are read. Distinct counts are approximate, string columns have no min/max, and timestamps are UTC
    with millisecond precision.
    """
    session = store.spark.newSession()
    pinned_name = store.pinned_name(table)
    session.conf.set("spark.sql.cbo.enabled", "true")
    session.conf.set("spark.sql.session.timeZone", "UTC")
    row_count = json.loads(
        session.sql(f"describe extended {pinned_name} as json").first()[0]
    )["statistics"]["num_rows"]
    estimated_rows = optimizer_rows(session.table(store.name(table)))

    def describe_column(column: str, data_type: str) -> tuple:
        stats = dict(session.sql(f"describe extended {pinned_name} {column}").collect())
        width = len("YYYY-MM-DD hh:mm:ss.fff") if data_type == "timestamp" else None
        min_max = (
            None if stats[stat] == "NULL" else stats[stat][:width]
            for stat in ("min", "max")
        )
        counts = (int(stats[stat]) for stat in ("num_nulls", "distinct_count"))
        return table.name, column, row_count, *counts, *min_max, estimated_rows

    return store.spark.createDataFrame(
        [describe_column(*column) for column in table.columns.items()], _REPORT_SCHEMA
    ).coalesce(1)
