"""Streaming aggregation of hourly plays, listeners and minutes listened."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.times import HOUR, floor_time, utc_date
from playledger.functions.tracks import duration_minutes
from playledger.model.tables import PLAY_KEY, Table
from playledger.operators.flatten import flatten_play_times
from playledger.operators.joins import union_all
from playledger.operators.plays import filter_valid_timestamps
from playledger.operators.pruning import find_matching_stored_rows, time_spans
from playledger.plans.merging import exclude_forgotten_listeners
from playledger.scratch import cached
from playledger.sources.store import Store
from playledger.streaming.batches import start_foreach_batch
from playledger.streaming.ledger import DATE_COLUMN, TableOverwrite, absorb

_TOTALS = {"plays": "bigint", "listeners": "bigint", "ms": "double"}

HOURLY_TOTALS = Table(
    "hourly_listening", {"hour_utc": "timestamp", **_TOTALS}, key=("hour_utc",)
)

# Deltas to the hourly totals: one row when a play is first seen, and another each time its duration increases.
COUNTED_PLAYS = Table(
    "hourly_listening_ledger",
    {
        "listener_id": "bigint",
        "played_at_utc": "timestamp",
        "revision": "int",
        "duration_ms": "bigint",
        **HOURLY_TOTALS.columns,
        DATE_COLUMN: "date",
    },
    key=(*PLAY_KEY, "revision"),
    time="hour_utc",
    partition_date=DATE_COLUMN,
)


def _compute_ledger_deltas(incoming_plays: DataFrame, store: Store) -> DataFrame:
    """Return ledger rows for incoming plays that are new or have a longer duration than previously recorded."""
    listener_hour_key = ["listener_id", "hour_utc"]
    spans = time_spans(incoming_plays, "hour_utc")
    stored_plays = store.read(COUNTED_PLAYS, [span.day for span in spans])
    plays = (
        union_all(
            [
                incoming_plays,
                find_matching_stored_rows(
                    stored_plays, incoming_plays, listener_hour_key, "hour_utc", spans
                ),
            ]
        )
        .groupBy(*listener_hour_key, "played_at_utc", DATE_COLUMN)
        .agg(
            F.count("revision").alias("revision"),
            F.max("duration_ms").alias("duration_ms"),
            F.max(F.when(F.col("revision").isNotNull(), F.col("duration_ms"))).alias(
                "counted_ms"
            ),
        )
    )
    is_new = F.col("revision") == 0
    # Previously counted plays sort first, so a new play ranks first only if the listener had none in that hour.
    is_first_in_hour = (
        F.row_number().over(
            Window.partitionBy(*listener_hour_key).orderBy(is_new, "played_at_utc")
        )
        == 1
    )
    current_ms, counted_ms = (
        F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        for name in ("duration_ms", "counted_ms")
    )
    deltas = {
        "plays": is_new.cast("int"),
        "listeners": (is_new & is_first_in_hour).cast("int"),
        "ms": current_ms - counted_ms,
    }
    return plays.withColumns(deltas).filter(
        is_new | ~F.col("duration_ms").eqNullSafe(F.col("counted_ms"))
    )


def _update_totals(added: DataFrame, store: Store) -> TableOverwrite:
    partial_totals = store.read(HOURLY_TOTALS).unionByName(
        added.select(*HOURLY_TOTALS.columns)
    )
    return TableOverwrite(
        partial_totals.groupBy("hour_utc").agg(
            *(F.sum(name).alias(name) for name in _TOTALS)
        )
    )


def stream_hourly_listening(
    polls: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `HOURLY_TOTALS`, counting each play once in its event-time hour with its maximum reported duration."""

    def process_batch(batch: DataFrame) -> None:
        plays = (
            filter_valid_timestamps(
                flatten_play_times(
                    exclude_forgotten_listeners(batch, store), duration_ms="duration_ms"
                )
            )
            .groupBy(*PLAY_KEY)
            .agg(F.max("duration_ms").alias("duration_ms"))
            .withColumns(
                {
                    "hour_utc": floor_time("played_at_utc", HOUR),
                    DATE_COLUMN: utc_date("played_at_utc"),
                }
            )
        )
        with cached(plays):
            store.append(COUNTED_PLAYS, _compute_ledger_deltas(plays, store))
        absorb(store, COUNTED_PLAYS, HOURLY_TOTALS, _update_totals)

    return start_foreach_batch(polls, process_batch, checkpoint, every)


def hourly_listening(store: Store) -> DataFrame:
    """Read the hourly totals, with listening time converted to minutes."""
    return (
        store.read(HOURLY_TOTALS)
        .withColumn("minutes", duration_minutes(F.col("ms")))
        .drop("ms")
    )
