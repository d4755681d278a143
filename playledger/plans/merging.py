"""Insert-only merge and per-listener overwrite. Both are idempotent and filter out incoming forgotten listeners."""

from pyspark.sql import Column, DataFrame

from playledger.model.tables import FORGOTTEN_LISTENERS, Table
from playledger.operators.joins import broadcast_if_small
from playledger.operators.pruning import find_matching_stored_rows, time_spans
from playledger.sources.store import Store, listener_bucket


def collect_partition_values(rows: DataFrame, partition_col: Column | str) -> list:
    """Collect the distinct non-null dates or buckets, sorted. The size is bounded by partition count, not row count."""
    return sorted(
        value
        for (value,) in rows.select(partition_col).distinct().collect()
        if value is not None
    )


def exclude_forgotten_listeners(rows: DataFrame, store: Store) -> DataFrame:
    """Filter out rows that belong to forgotten listeners (deleted accounts)."""
    if "listener_id" not in rows.columns or not store.exists(FORGOTTEN_LISTENERS):
        return rows
    return rows.join(store.read(FORGOTTEN_LISTENERS), "listener_id", "left_anti")


def append_unseen(
    rows: DataFrame,
    table: Table,
    store: Store,
    maybe_stored: Column | str = "true",
    unique: bool = False,
) -> int:
    """Append rows whose key is not in the table yet and return the number added. For `unique`, see `Store.append`.

    For date-partitioned tables, the lookup is pruned to the time ranges of the rows matching `maybe_stored`.
    `rows` is evaluated several times, so cache it if it is expensive to compute.
    """
    if store.exists(table):
        key = list(table.key)
        candidates = rows.filter(maybe_stored)
        if table.time:
            spans = time_spans(candidates, table.time)
            existing = find_matching_stored_rows(
                store.read(table, [span.day for span in spans]),
                candidates,
                key,
                table.time,
                spans,
            )
        else:
            existing = store.read(table).join(candidates, key, "left_semi")
        rows = rows.join(existing, key, "left_anti")
    return store.append(table, exclude_forgotten_listeners(rows, store), unique)


def get_listener_buckets(
    listeners: DataFrame, table: Table, store: Store
) -> list[int] | None:
    """Return the buckets the listeners map to, or None if the table is unbucketed or every bucket is affected."""
    num_buckets = store.version(table).buckets
    affected_buckets = (
        collect_partition_values(listeners, listener_bucket(num_buckets))
        if num_buckets
        else []
    )
    return affected_buckets if len(affected_buckets) < num_buckets else None


def replace_listeners(
    fresh: DataFrame,
    polled: DataFrame,
    table: Table,
    store: Store,
    unique: bool = False,
) -> None:
    """Replace the `polled` listeners' rows with those in `fresh`, clearing any polled listener absent from `fresh`.

    Only the buckets containing a polled listener are rewritten.
    """
    listeners = polled.select("listener_id").distinct()
    if store.exists(table):
        # Spark overestimates the distinct key count and would shuffle the stored rows before seeing the actual size.
        listeners = broadcast_if_small(listeners, listeners.count())
    buckets = get_listener_buckets(polled, table, store)
    unchanged_rows = store.read(table, buckets).join(
        listeners, "listener_id", "left_anti"
    )
    store.replace(
        table,
        exclude_forgotten_listeners(fresh, store),
        buckets,
        unchanged_rows,
        unique=unique,
    )
