"""Streaming updates to player snapshots and device handoffs from player polls."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.times import shift_time, utc_date
from playledger.model.tables import Table
from playledger.operators.flatten import active_playback
from playledger.operators.ordering import with_next_row
from playledger.plans.merging import append_unseen, collect_partition_values
from playledger.plans.player import PlayerSnapshot, refresh_snapshot
from playledger.scratch import cached
from playledger.sources.store import Store
from playledger.streaming.batches import start_foreach_batch
from playledger.streaming.ledger import DATE_COLUMN, TableOverwrite, absorb

# A device change after a longer inactivity gap than this counts as new playback, not a handoff.
HANDOFF_GAP = timedelta(minutes=30)

_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "listener_id": "bigint",
    "fetched_at": "timestamp",
}

DEVICE_SIGHTINGS = Table(
    "device_sightings",
    {
        **_RESPONSE_COLUMNS,
        "device_id": "string",
        "track_id": "string",
        DATE_COLUMN: "date",
    },
    key=("response_id",),
    time="fetched_at",
    partition_date=DATE_COLUMN,
)
DEVICE_HANDOFFS = Table(
    "device_handoffs",
    {
        **_RESPONSE_COLUMNS,
        "from_device_id": "string",
        "to_device_id": "string",
        "same_track": "boolean",
        DATE_COLUMN: "date",
    },
    key=("response_id",),
    time="fetched_at",
    partition_date=DATE_COLUMN,
)


def stream_player_state(
    snapshot: PlayerSnapshot,
    polls: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a player snapshot from polls that may arrive out of order.

    Spark's state store holds the latest usable response per listener, including idle ones. Only that response
    is applied, so a late poll cannot overwrite a row or restore a deleted one. Unusable
    responses bypass the state store and are quarantined.
    """

    def process_batch(batch: DataFrame) -> None:
        with cached(batch):
            refresh_snapshot(snapshot, batch, store)

    latest_response = F.max_by(
        F.struct(*polls.columns), F.struct("fetched_at", "response_id")
    ).alias("newest")
    latest_per_listener = (
        polls.filter(snapshot.usable())
        .groupBy("listener_id")
        .agg(latest_response)
        .select("newest.*")
    )
    store.create_if_absent(snapshot.table)
    return start_foreach_batch(
        latest_per_listener.unionByName(polls.filter(~snapshot.usable())),
        process_batch,
        checkpoint,
        every,
    )


def device_handoffs(device_events: DataFrame) -> DataFrame:
    """Return device changes between a listener's consecutive events within `HANDOFF_GAP`."""
    lead_columns = ["response_id", "device_id", "track_id"]
    event_pairs = with_next_row(
        device_events,
        "listener_id",
        "fetched_at",
        HANDOFF_GAP,
        lead_columns,
        ties=["response_id"],
    )
    return event_pairs.filter(F.col("next.device_id") != F.col("device_id")).select(
        "next.response_id",
        "listener_id",
        "next.fetched_at",
        F.col("device_id").alias("from_device_id"),
        F.col("next.device_id").alias("to_device_id"),
        F.coalesce(F.col("next.track_id") == F.col("track_id"), F.lit(False)).alias(
            "same_track"
        ),
        utc_date("next.fetched_at").alias(DATE_COLUMN),
    )


def _recompute_handoffs(added: DataFrame, store: Store) -> TableOverwrite:
    """Recompute handoffs for each listener and date that the new device events may affect."""
    join_keys = ["listener_id", DATE_COLUMN]
    affected_date = F.explode(
        F.array(DATE_COLUMN, utc_date(shift_time("fetched_at", HANDOFF_GAP)))
    ).alias(DATE_COLUMN)
    affected_keys = added.select("listener_id", affected_date).distinct()
    keys_with_lookback = affected_keys.select(
        "listener_id",
        F.explode(F.array(F.date_sub(DATE_COLUMN, 1), DATE_COLUMN)).alias(DATE_COLUMN),
    )

    dates = collect_partition_values(affected_keys, DATE_COLUMN)
    stored_events = store.read(
        DEVICE_SIGHTINGS, {*dates, *(day - timedelta(days=1) for day in dates)}
    )
    handoffs = device_handoffs(
        stored_events.join(keys_with_lookback, join_keys, "left_semi")
    )
    unchanged = store.read(DEVICE_HANDOFFS, dates).join(
        affected_keys, join_keys, "left_anti"
    )
    return TableOverwrite(
        handoffs.join(affected_keys, join_keys, "left_semi"), dates, unchanged
    )


def stream_device_handoffs(
    polls: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `DEVICE_HANDOFFS`, the playback transfers between devices. A late poll may retract a handoff."""

    def process_batch(batch: DataFrame) -> None:
        device_events = active_playback(batch).filter(F.col("device.id").isNotNull())
        device_events = device_events.withColumns(
            {
                "device_id": F.col("device.id"),
                "track_id": F.col("item.id"),
                DATE_COLUMN: utc_date("fetched_at"),
            }
        )
        with cached(
            device_events.select(*DEVICE_SIGHTINGS.columns).distinct()
        ) as distinct_events:
            append_unseen(distinct_events, DEVICE_SIGHTINGS, store)
        absorb(store, DEVICE_SIGHTINGS, DEVICE_HANDOFFS, _recompute_handoffs)

    return start_foreach_batch(polls, process_batch, checkpoint, every)
