"""Sessionization, skip detection and transition counts for consecutive plays."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.times import floor_time, micros, micros_between
from playledger.operators.ordering import with_next_row

# Consecutive plays that start further apart than this belong to different sessions.
SESSION_GAP = timedelta(minutes=30)


def session_slot(time_col: str) -> Column:
    """Bucket a timestamp into a slot of length `SESSION_GAP`, so all plays starting in a slot share a session."""
    return floor_time(time_col, SESSION_GAP).alias("slot")


def sessionize_slots(slots: DataFrame) -> DataFrame:
    """Add `session_start` to a listener's slots, given the `first` and `last` play time of each.

    The window holds at most one row per half hour, regardless of how many plays the listener has.
    """
    window = Window.partitionBy("listener_id").orderBy("slot")
    previous_play_time = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = micros_between(previous_play_time, "first") <= micros(SESSION_GAP)
    with_starts = slots.withColumn(
        "session_start", F.when(is_same_session, None).otherwise(F.col("first"))
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return with_starts.withColumn(
        "session_start", F.max("session_start").over(running_window)
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge a listener's sessions that overlap or are at most `SESSION_GAP` apart, summing their play counts."""
    slots = sessions.groupBy("listener_id", session_slot("session_start")).agg(
        F.min("session_start").alias("first"),
        F.max("session_end").alias("last"),
        F.sum("plays").alias("plays"),
    )
    return (
        sessionize_slots(slots)
        .groupBy("listener_id", "session_start")
        .agg(F.max("last").alias("session_end"), F.sum("plays").alias("plays"))
    )


def with_next_play(plays: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Add `next`: the time and `columns` of the next play in the session, or null for the session's last play."""
    return with_next_row(plays, "listener_id", "played_at_utc", SESSION_GAP, columns)


def with_skipped(plays: DataFrame) -> DataFrame:
    """Add `skipped`: whether the next play started before half the track had played.

    It is null when unknown: for the last play of a session, or without a positive duration.
    """
    elapsed_ms = micros_between("played_at_utc", "next.played_at_utc") / 1000
    skipped = F.when(F.col("duration_ms") > 0, 2 * elapsed_ms < F.col("duration_ms"))
    return with_next_play(plays).withColumn("skipped", skipped).drop("next")


def count_transitions(plays: DataFrame, column: str) -> DataFrame:
    """Count how often each `source` value is directly followed by each `target`. Pairs with a null are dropped."""
    pairs = with_next_play(plays, [column]).select(
        F.col(column).alias("source"), F.col("next")[column].alias("target")
    )
    return pairs.dropna().groupBy("source", "target").agg(F.count("*").alias("weight"))
