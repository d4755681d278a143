"""Incremental sessionization that extends and merges listening sessions as plays arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playledger.functions.times import micros, shift_time, utc_date
from playledger.model.tables import PLAY_KEY, Table
from playledger.operators.flatten import flatten_play_times
from playledger.operators.joins import join_summary, union_all
from playledger.operators.plays import filter_valid_timestamps
from playledger.operators.pruning import time_spans, dates_to_spans
from playledger.operators.sessions import SESSION_GAP, merge_sessions
from playledger.plans.merging import append_unseen, collect_partition_values
from playledger.scratch import cached
from playledger.sources.store import Store
from playledger.streaming.batches import start_foreach_batch
from playledger.streaming.ledger import DATE_COLUMN, TableOverwrite, absorb

SESSION_PLAYS = Table(
    "listening_sessions_ledger",
    {"listener_id": "bigint", "played_at_utc": "timestamp", DATE_COLUMN: "date"},
    key=PLAY_KEY,
    time="played_at_utc",
    partition_date=DATE_COLUMN,
)
# Sessions are partitioned by their end date.
SESSIONS = Table(
    "listening_sessions",
    {
        "listener_id": "bigint",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "plays": "bigint",
        DATE_COLUMN: "date",
    },
    key=("listener_id", "session_end"),
    time="session_end",
    partition_date=DATE_COLUMN,
)


def _get_affected_dates(
    added: DataFrame, listeners: DataFrame, store: Store
) -> set[date]:
    """Return the dates of the new plays and the end dates of stored sessions they could merge with.

    Such a session can end on the previous day if a play is shortly after midnight. It can end on a later date only if
    its listener has a play shortly before every midnight until then, so the search looks ahead in doubling steps.
    """
    spans = time_spans(added, "played_at_utc")
    dates, stored_by_ordinal = {span.day for span in spans}, {
        day.toordinal(): day for day in store.dates(SESSION_PLAYS)
    }

    def get_stored_dates(start_dates: list[date], offsets: range) -> set[date]:
        ordinals = (
            start.toordinal() + offset for start in start_dates for offset in offsets
        )
        return {
            stored_by_ordinal[ordinal]
            for ordinal in ordinals
            if ordinal in stored_by_ordinal
        }

    early_play_dates = [
        span.day
        for span, day_span in zip(spans, dates_to_spans(dates))
        if span.first - day_span.first <= micros(SESSION_GAP)
    ]
    is_near_day_end = utc_date(shift_time("played_at_utc", SESSION_GAP)) > F.col(
        DATE_COLUMN
    )
    unchecked_dates, lookahead_days = set(dates), 1
    while boundary_dates := [
        day
        for day in unchecked_dates
        if not get_stored_dates([day], range(1, 2)) <= dates
    ]:
        day_end_plays = (
            store.read(SESSION_PLAYS, boundary_dates)
            .filter(is_near_day_end)
            .join(listeners, "listener_id", "left_semi")
        )
        unchecked_dates = (
            get_stored_dates(
                collect_partition_values(day_end_plays, DATE_COLUMN),
                range(1, lookahead_days + 1),
            )
            - dates
        )
        dates, lookahead_days = dates | unchecked_dates, 2 * lookahead_days
    return dates | get_stored_dates(early_play_dates, range(-1, 0))


def _merge_sessions(added: DataFrame, store: Store) -> TableOverwrite:
    """Convert each new play to a single-play session and merge it with the listener's stored sessions."""
    listeners = added.select("listener_id").distinct()
    dates = _get_affected_dates(added, listeners, store)
    stored_sessions = store.read(SESSIONS, dates)
    played_at = F.col("played_at_utc")
    new_sessions = added.withColumns(
        {"session_start": played_at, "session_end": played_at, "plays": F.lit(1)}
    )
    merged = merge_sessions(
        union_all(
            [
                join_summary(stored_sessions, listeners, "listener_id", "left_semi"),
                new_sessions,
            ]
        )
    )
    unchanged = join_summary(stored_sessions, listeners, "listener_id", "left_anti")
    return TableOverwrite(
        merged.withColumn(DATE_COLUMN, utc_date("session_end")), dates, unchanged
    )


def stream_listening_sessions(
    polls: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `SESSIONS`, including open sessions. A late play can extend a session or merge two into one."""

    def process_batch(batch: DataFrame) -> None:
        plays = (
            filter_valid_timestamps(flatten_play_times(batch))
            .select(*PLAY_KEY)
            .distinct()
        )
        with cached(
            plays.withColumn(DATE_COLUMN, utc_date("played_at_utc"))
        ) as dated_plays:
            append_unseen(dated_plays, SESSION_PLAYS, store)
        absorb(store, SESSION_PLAYS, SESSIONS, _merge_sessions)

    return start_foreach_batch(polls, process_batch, checkpoint, every)
