"""Incremental table updates that handle late data without keeping every event in Spark's state store.

Each micro-batch first appends its new events to a ledger, a date-partitioned table. Unprocessed ledger
versions are then applied to the target table, which commits the last applied version along with its rows.
A replayed batch appends nothing, and the next batch recovers from a failure between the two steps,
so every event is counted exactly once.
"""

from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from playledger.model.tables import Table
from playledger.sources.store import Store

DATE_COLUMN = "date_utc"


class TableOverwrite(NamedTuple):
    """New and unchanged rows that overwrite the given date partitions, or the whole table if `dates` is None."""

    rows: DataFrame
    dates: Collection[date] | None = None
    unchanged: DataFrame | None = None


def absorb(
    store: Store,
    ledger: Table,
    target: Table,
    build_overwrite: Callable[[DataFrame, Store], TableOverwrite],
) -> None:
    """Update `target` from the rows appended to `ledger` since the last applied version."""
    applied_version = store.version(target).absorbed
    latest_version = store.version(ledger).number
    if latest_version > applied_version:
        overwrite = build_overwrite(
            store.read_appended(ledger, applied_version, latest_version), store
        )
        store.replace(
            target,
            overwrite.rows,
            overwrite.dates,
            overwrite.unchanged,
            absorbed=latest_version,
        )
