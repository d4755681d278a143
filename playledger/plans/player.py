"""Refresh the three player snapshots: current playback, play queue and available devices."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.tracks import list_length
from playledger.model.feeds import DEVICE_POLLS, PLAYBACK_POLLS, QUEUE_POLLS, Feed
from playledger.model.tables import (
    AVAILABLE_DEVICES,
    CURRENT_PLAYBACK,
    PLAY_QUEUE,
    Table,
)
from playledger.operators.constraints import select_table_columns
from playledger.operators.flatten import (
    flatten_devices,
    flatten_playback,
    flatten_queue,
)
from playledger.operators.ordering import get_latest_responses
from playledger.operators.snapshots import device_list_violation
from playledger.plans.merging import replace_listeners
from playledger.plans.parallel import run_in_parallel
from playledger.plans.quarantine import set_aside
from playledger.sources.store import Store


@dataclass(frozen=True)
class PlayerSnapshot:
    """A snapshot table built from each listener's latest usable response.

    By default every response is usable, so an idle player or an empty queue clears the listener's rows.
    """

    feed: Feed
    table: Table
    flatten: Callable[[DataFrame], DataFrame]

    def usable(self) -> Column:
        return F.lit(True)

    def set_aside_invalid(self, polls: DataFrame, store: Store) -> None:
        """Quarantine responses that violate table constraints. No-op by default: only device lists can be invalid."""


class DeviceSnapshot(PlayerSnapshot):
    """A snapshot that keeps the last known devices when a list is empty or invalid, since devices often go offline."""

    def usable(self) -> Column:
        return (list_length("devices") > 0) & device_list_violation(
            F.col("devices")
        ).isNull()

    def set_aside_invalid(self, polls: DataFrame, store: Store) -> None:
        checked_polls = polls.select(
            *self.feed.columns, device_list_violation(F.col("devices")).alias("reason")
        )
        set_aside(checked_polls, self.table, store)


PLAYBACK = PlayerSnapshot(PLAYBACK_POLLS, CURRENT_PLAYBACK, flatten_playback)
QUEUE = PlayerSnapshot(QUEUE_POLLS, PLAY_QUEUE, flatten_queue)
DEVICES = DeviceSnapshot(DEVICE_POLLS, AVAILABLE_DEVICES, flatten_devices)
PLAYER_SNAPSHOTS = (PLAYBACK, QUEUE, DEVICES)


def refresh_snapshot(snapshot: PlayerSnapshot, polls: DataFrame, store: Store) -> None:
    """Update one snapshot. Listeners without a usable response keep their existing rows.

    Batches must arrive in chronological order; `streaming.player` also handles out-of-order batches.
    """
    usable_polls = polls.filter(snapshot.usable())
    new_rows = select_table_columns(
        snapshot.flatten(get_latest_responses(usable_polls, "listener_id")),
        snapshot.table,
    )
    replace_job = partial(replace_listeners, new_rows, usable_polls, snapshot.table)
    run_in_parallel(store, partial(snapshot.set_aside_invalid, polls), replace_job)


def refresh_player_state(feeds: Mapping[Feed, DataFrame], store: Store) -> None:
    """Update all three snapshots."""
    run_in_parallel(
        store,
        *(
            partial(refresh_snapshot, snapshot, feeds[snapshot.feed])
            for snapshot in PLAYER_SNAPSHOTS
        )
    )
