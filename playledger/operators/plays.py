"""Deduplication of plays from overlapping polls. A play is keyed by listener and start time, regardless of track."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.model.tables import LISTENING_HISTORY, PLAY_KEY
from playledger.operators.constraints import select_table_columns
from playledger.operators.flatten import flatten_play_times, flatten_plays
from playledger.operators.ordering import first_row_per_group, top_n_per_group
from playledger.operators.pruning import (
    find_matching_stored_rows,
    build_date_filter,
    time_spans,
)
from playledger.scratch import materialize

# Maximum number of plays returned by one poll, and the size of a listener's snapshot of recent plays.
PLAYS_PER_POLL = 50


def filter_valid_timestamps(items: DataFrame) -> DataFrame:
    """Return the flattened items that have a valid timestamp."""
    return items.filter(F.col("played_at_utc").isNotNull())


def find_invalid_timestamp_items(polls: DataFrame) -> DataFrame:
    """Return the items rejected for a missing or malformed timestamp, with their location, raw value and reason."""
    invalid_items = flatten_play_times(polls).filter(F.col("played_at_utc").isNull())
    reason = F.lit("played_at_utc: not_null").alias("reason")
    return invalid_items.select(
        reason, "response_id", "listener_id", "position", "played_at"
    )


def deduplicate_plays(
    polls: DataFrame,
    earliest: str = "fetched_at",
    arrival: Sequence[str] = ("response_id",),
) -> DataFrame:
    """Return one history row per play.

    Polls can hold conflicting records for a play. The first record by column `earliest` is kept. Ties are
    broken deterministically by lowest track ID, then the `arrival` columns, then list position.
    """
    order = [earliest, F.asc_nulls_last("track_id"), *arrival, "position"]
    return select_table_columns(
        first_row_per_group(
            filter_valid_timestamps(flatten_plays(polls)), PLAY_KEY, order
        ),
        LISTENING_HISTORY,
    )


def stored_plays(plays: DataFrame, history: DataFrame) -> DataFrame:
    """Return the history rows matching `plays`, scanning only their time ranges. `plays` is read twice."""
    spans = time_spans(plays, LISTENING_HISTORY.time)
    pruned_history = history.filter(
        build_date_filter(
            LISTENING_HISTORY.partition_date, (span.day for span in spans)
        )
    )
    return find_matching_stored_rows(
        pruned_history, plays, PLAY_KEY, LISTENING_HISTORY.time, spans
    )


def new_plays(plays: DataFrame, history: DataFrame) -> DataFrame:
    """Return the plays not yet in the history. A stored play takes precedence even if its track differs."""
    plays = materialize(plays)
    return plays.join(stored_plays(plays, history), list(PLAY_KEY), "left_anti")


def get_latest_plays(plays: DataFrame, limit: int = PLAYS_PER_POLL) -> DataFrame:
    """Return each listener's `limit` most recent plays."""
    return top_n_per_group(
        plays, ["listener_id"], [F.desc("played_at_utc")], limit
    ).drop("position")
