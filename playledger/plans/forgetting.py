"""Account deletion: purge listeners from all tables and exclude them from future loads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.inventory import ALL_TABLES
from playledger.model.tables import FORGOTTEN_LISTENERS, Table
from playledger.plans.compaction import list_superseded_folders
from playledger.plans.merging import (
    append_unseen,
    collect_partition_values,
    exclude_forgotten_listeners,
)
from playledger.plans.parallel import run_in_parallel
from playledger.sources.store import Store, listener_bucket


def forget_listeners(requests: DataFrame, store: Store) -> list[str]:
    """Delete each requested `listener_id` from all tables, including quarantine tables and streaming ledgers.

    The ids are recorded first so that later loads filter them out. Each table is then updated atomically, so an
    interrupted deletion can be completed by calling this again. Null, unknown and duplicate ids are safe to pass.

    Superseded files may still contain the rows. Those written by this store instance are deleted. Folders from earlier
    runs are returned for the retention job to delete. Adopted exports, landed files and streaming checkpoints are
    outside the store and are not modified. Like any writer, this must not run concurrently with a stream.
    """
    append_unseen(
        requests.select("listener_id").dropna().distinct(), FORGOTTEN_LISTENERS, store
    )
    listener_tables = [
        table
        for table in ALL_TABLES
        if "listener_id" in table.columns and store.exists(table)
    ]
    if listener_tables:
        run_in_parallel(
            store,
            *(partial(_purge_forgotten_listeners, table) for table in listener_tables),
        )
    return [
        folder
        for table in listener_tables
        for folder in list_superseded_folders(store, table, keep_versions=1)
    ]


def _purge_forgotten_listeners(table: Table, store: Store) -> None:
    """Rewrite the date partitions or buckets containing forgotten listeners, or the whole table if unpartitioned."""
    version = store.version(table)
    is_partitioned = not version.export and bool(
        table.partition_date or version.buckets
    )
    partition_col = (
        table.partition_date or listener_bucket(version.buckets)
        if is_partitioned
        else F.lit(True)
    )
    rows_to_delete = store.read(table).join(
        store.read(FORGOTTEN_LISTENERS), "listener_id", "left_semi"
    )
    if affected_partitions := collect_partition_values(rows_to_delete, partition_col):
        partitions = affected_partitions if is_partitioned else None
        store.replace(
            table,
            exclude_forgotten_listeners(store.read(table, partitions), store),
            partitions,
            unique=True,
        )
    store.discard_superseded(table)
