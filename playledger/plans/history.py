"""Load plays into the recent plays snapshot and the permanent, append-only history."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.model.tables import (
    ARTIST_GENRES,
    LISTENING_HISTORY,
    PLAY_KEY,
    RECENTLY_PLAYED,
)
from playledger.operators.joins import broadcast_if_small
from playledger.operators.plays import (
    PLAYS_PER_POLL,
    deduplicate_plays,
    get_latest_plays,
    find_invalid_timestamp_items,
)
from playledger.plans.merging import append_unseen, replace_listeners
from playledger.plans.parallel import run_in_parallel
from playledger.plans.quarantine import set_aside
from playledger.plans.summaries import HISTORY_INDEX, get_history_index
from playledger.scratch import cached
from playledger.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HistoryLoadResult:
    """Row counts for a load: distinct plays in the batch, new plays, and total plays in the history afterwards."""

    batch_plays: int
    new_plays: int
    history_plays: int


def set_aside_untimed(polls: DataFrame, store: Store) -> int:
    """Quarantine items with a missing or invalid timestamp."""
    return set_aside(find_invalid_timestamp_items(polls), LISTENING_HISTORY, store)


def store_recent_plays(plays: DataFrame, store: Store) -> None:
    """Replace the recent plays of every listener in a deduplicated batch. Other listeners are unchanged.

    Each listener's cutoff timestamp is computed from the key columns alone, to avoid shuffling full rows for ranking.
    """
    latest_by_listener = get_latest_plays(plays.select(*PLAY_KEY)).groupBy(
        F.col("listener_id").alias("listener")
    )
    listener_stats = latest_by_listener.agg(
        F.min("played_at_utc").alias("kept_from"), F.count("*").alias("kept")
    )
    with cached(
        listener_stats.filter(F.col("kept") == PLAYS_PER_POLL).drop("kept")
    ) as cutoffs:
        is_before_cutoff = (F.col("listener_id") == F.col("listener")) & (
            F.col("played_at_utc") < F.col("kept_from")
        )
        recent_plays = plays.join(
            broadcast_if_small(cutoffs, cutoffs.count()), is_before_cutoff, "left_anti"
        )
        replace_listeners(recent_plays, plays, RECENTLY_PLAYED, store, unique=True)


def append_unseen_plays(plays: DataFrame, store: Store) -> int:
    """Append plays missing from the history, regardless of age, and return the number added.

    The history lookup is pruned to the plays' time ranges. If `get_history_index` has created an index, plays within
    a listener's indexed range are checked against it instead, which avoids scanning inactive listeners' old partitions.
    """
    if not store.exists(HISTORY_INDEX):
        return append_unseen(plays, LISTENING_HISTORY, store)
    index = get_history_index(store)
    # Listeners with fewer than PLAYS_PER_POLL plays have no row at this position: all of their plays are indexed.
    oldest = index.filter(F.col("position") == PLAYS_PER_POLL).selectExpr(
        "listener_id", "played_at_utc as indexed_from"
    )
    with cached(
        plays.join(index, list(PLAY_KEY), "left_anti").join(
            oldest, "listener_id", "left"
        )
    ) as unindexed_plays:
        maybe_stored = F.col("played_at_utc") < F.col("indexed_from")
        return append_unseen(unindexed_plays, LISTENING_HISTORY, store, maybe_stored)


def merge_into_history(plays: DataFrame, store: Store) -> HistoryLoadResult:
    """Append new plays, creating the history if needed, and return load counts. Existing rows are never updated."""
    added_count = append_unseen_plays(plays, store)
    load = HistoryLoadResult(plays.count(), added_count, store.count(LISTENING_HISTORY))
    log.info(
        "%d of %d plays were new; the history holds %d",
        load.new_plays,
        load.batch_plays,
        load.history_plays,
    )
    return load


def refresh_recent_plays(polls: DataFrame, store: Store) -> None:
    """Update the snapshot of recent plays from any number of polls."""
    with cached(deduplicate_plays(polls)) as plays:
        run_in_parallel(
            store, partial(set_aside_untimed, polls), partial(store_recent_plays, plays)
        )


def ingest_history(
    polls: DataFrame, store: Store, arrival: Sequence[str] = ("response_id",)
) -> HistoryLoadResult:
    """Merge any number of overlapping polls into the history."""
    with cached(deduplicate_plays(polls, arrival=arrival)) as plays:
        _, load = run_in_parallel(
            store, partial(set_aside_untimed, polls), partial(merge_into_history, plays)
        )
    return load


def replay_history(store: Store) -> HistoryLoadResult:
    """Merge the stored recent plays into the history to complete a load without reading any responses."""
    if not store.exists(RECENTLY_PLAYED):
        raise LookupError(
            f"nothing to replay: {store.root} has no table {RECENTLY_PLAYED.name}"
        )
    store.create_if_absent(ARTIST_GENRES)
    return merge_into_history(store.read(RECENTLY_PLAYED), store)
