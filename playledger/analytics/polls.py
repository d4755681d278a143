"""Audits of play polls: per-poll load counts, coverage gaps and conflicting records."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.times import (
    DAY,
    micros,
    micros_between,
    parse_played_at,
    utc_date,
)
from playledger.functions.tracks import list_length
from playledger.model.tables import PLAY_KEY
from playledger.operators.flatten import flatten_play_times
from playledger.operators.joins import join_summary
from playledger.operators.ordering import with_running_aggregate
from playledger.operators.plays import (
    PLAYS_PER_POLL,
    new_plays,
    stored_plays,
    filter_valid_timestamps,
)
from playledger.scratch import materialize

_POLL_ORDER = ["fetched_at", "response_id"]


def _poll_summaries(polls: DataFrame) -> DataFrame:
    """Return one row per distinct poll with its item count, invalid timestamp count and min and max play time."""
    distinct_polls = polls.select(
        "listener_id", *_POLL_ORDER, F.col("items.played_at").alias("sent")
    ).distinct()
    return distinct_polls.withColumn(
        "times", F.array_compact(F.transform("sent", parse_played_at))
    ).select(
        "listener_id",
        *_POLL_ORDER,
        list_length("sent").cast("bigint").alias("item_count"),
        (list_length("sent") - list_length("times")).cast("bigint").alias("rejected"),
        F.array_min("times").alias("earliest"),
        F.array_max("times").alias("latest"),
    )


def _with_prior_poll_aggregate(
    polls: DataFrame, output_col: str, agg_func: Callable[[str], Column], value_col: str
) -> DataFrame:
    return with_running_aggregate(
        polls,
        output_col,
        agg_func,
        value_col,
        ["listener_id"],
        utc_date("fetched_at"),
        _POLL_ORDER,
    )


def poll_load_counts(polls: DataFrame, history: DataFrame) -> DataFrame:
    """Return each poll's new play count and the listener's resulting history size, as if loaded sequentially."""
    first_poll = F.min(F.struct(*_POLL_ORDER)).alias("poll")
    first_poll_per_play = (
        filter_valid_timestamps(flatten_play_times(polls))
        .groupBy(*PLAY_KEY)
        .agg(first_poll)
    )
    new_counts = (
        new_plays(first_poll_per_play, history)
        .groupBy("poll.response_id")
        .agg(F.count("*").alias("new_plays"))
    )
    load_counts = materialize(
        _poll_summaries(polls)
        .join(new_counts, "response_id", "left")
        .fillna(0, "new_plays")
    )
    load_counts = _with_prior_poll_aggregate(
        load_counts, "added_before", F.sum, "new_plays"
    )
    stored_counts = history.groupBy("listener_id").agg(F.count("*").alias("stored"))
    return (
        join_summary(load_counts, stored_counts, "listener_id", "left")
        .fillna(0, ["stored", "added_before"])
        .withColumn(
            "history_rows", F.col("stored") + F.col("added_before") + F.col("new_plays")
        )
        .select(
            "response_id",
            "listener_id",
            "item_count",
            "rejected",
            "new_plays",
            "history_rows",
        )
    )


def poll_gap_audit(polls: DataFrame, history: DataFrame) -> DataFrame:
    """Find full polls that start after the last previously known play, which suggests that plays were lost."""
    summaries = _with_prior_poll_aggregate(
        _poll_summaries(polls), "last_polled", F.max, "latest"
    )
    latest_stored = history.groupBy("listener_id").agg(
        F.max("played_at_utc").alias("last_stored")
    )
    return (
        join_summary(
            summaries.filter(F.col("item_count") >= PLAYS_PER_POLL),
            latest_stored,
            "listener_id",
            "left",
        )
        .select(
            "response_id",
            "listener_id",
            F.greatest("last_polled", "last_stored").alias("gap_start"),
            F.col("earliest").alias("gap_end"),
        )
        .filter(F.col("gap_end") > F.col("gap_start"))
        .withColumn("gap_ms", F.floor(micros_between("gap_start", "gap_end") / 1000))
    )


def recommend_poll_intervals(
    history: DataFrame, interval: timedelta = DAY
) -> DataFrame:
    """Compute how often each listener must be polled to avoid missing plays.

    A play remains available until `PLAYS_PER_POLL` newer plays have followed it. `safe_interval_ms` is the
    shortest such retention time, or null if no play has that many after it. `plays_at_risk` counts the plays
    that were available for less than `interval`.
    """
    plays = history.select(*PLAY_KEY, F.lit(1).alias("one"))
    play_date = utc_date("played_at_utc")
    indexed_plays = with_running_aggregate(
        plays, "earlier", F.sum, "one", ["listener_id"], play_date, ["played_at_utc"]
    )
    play_index = F.coalesce("earlier", F.lit(0))
    # Group by index to pair each play with the one that evicts it, avoiding a window partitioned by listener.
    retention_times = (
        indexed_plays.withColumn(
            "pushed_out", F.explode(F.array(play_index, play_index - PLAYS_PER_POLL))
        )
        .filter(F.col("pushed_out") >= 0)
        .groupBy("listener_id", "pushed_out")
        .agg(
            F.nullif(
                micros_between(F.min("played_at_utc"), F.max("played_at_utc")), F.lit(0)
            ).alias("stay")
        )
    )
    return retention_times.groupBy("listener_id").agg(
        F.count("*").alias("plays"),
        F.floor(F.min("stay") / 1000).alias("safe_interval_ms"),
        F.count_if(F.col("stay") < micros(interval)).alias("plays_at_risk"),
    )


def conflicting_plays(polls: DataFrame, history: DataFrame) -> DataFrame:
    """Find plays with conflicting track IDs across the polls and the history. The load silently keeps one."""
    polled = filter_valid_timestamps(flatten_play_times(polls, track_id="id")).select(
        *PLAY_KEY, "track_id"
    )
    polled = materialize(polled.filter(F.col("track_id").isNotNull()).distinct())
    stored = stored_plays(polled, history).select(
        *PLAY_KEY, F.col("track_id").alias("stored_track_id")
    )
    stored_differs = F.coalesce(
        F.every(F.col("track_id") != F.col("stored_track_id")), F.lit(False)
    )
    return (
        polled.join(stored, list(PLAY_KEY), "left")
        .groupBy(*PLAY_KEY, "stored_track_id")
        .agg(
            (F.count("*") + stored_differs.cast("int")).alias("track_count"),
            F.least(F.min("track_id"), "stored_track_id").alias("least_track_id"),
            F.greatest(F.max("track_id"), "stored_track_id").alias("greatest_track_id"),
        )
        .filter(F.col("track_count") > 1)
        .select(
            *PLAY_KEY,
            "track_count",
            "least_track_id",
            "greatest_track_id",
            "stored_track_id",
        )
    )
