"""Quarantine rejected records for inspection instead of failing the run or silently dropping them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.model.tables import TABLES, Table
from playledger.operators.joins import union_all
from playledger.plans.merging import append_unseen
from playledger.sources.store import Store


def rejects_of(table: Table) -> Table:
    """Return the quarantine table for `table`, which stores the rejection reason, JSON record and listener id."""
    columns = {
        "record_id": "string",
        "reason": "string",
        "record": "string",
        "listener_id": "bigint",
    }
    return Table(f"{table.name}_rejects", columns, key=("record_id", "reason"))


def set_aside(rows: DataFrame, table: Table, store: Store) -> int:
    """Append rows with a non-null `reason` to the table's quarantine, skipping duplicates. Return the number added."""
    rejected = rows.filter(F.col("reason").isNotNull())
    record_json = F.to_json(
        F.struct(*(name for name in rejected.columns if name != "reason")),
        {"timeZone": "UTC"},
    )
    listener_id = (
        F.col("listener_id") if "listener_id" in rejected.columns else F.lit(None)
    ).cast("bigint")
    records = rejected.select(
        "reason", record_json.alias("record"), listener_id.alias("listener_id")
    )
    records = records.withColumn("record_id", F.sha2("record", 256))
    quarantine_table = rejects_of(table)
    return append_unseen(
        records.dropDuplicates(list(quarantine_table.key)), quarantine_table, store
    )


def count_rejected_records(store: Store) -> DataFrame:
    """Count quarantined records by table and rejection reason."""
    records = union_all(
        store.read(rejects_of(table)).withColumn("table_name", F.lit(table.name))
        for table in TABLES
    )
    return records.groupBy("table_name", "reason").agg(F.count("*").alias("records"))
