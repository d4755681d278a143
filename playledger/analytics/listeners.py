"""Listener reports: top tracks, activity patterns, sessions, streaks and retention.

Plays are always aggregated before windowing by listener. Each window partition has one row per date, week
or hour, so its size is bounded by the time range regardless of how active the listener is.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.times import utc_date, utc_hour, utc_month, utc_week
from playledger.functions.tracks import duration_minutes, total_minutes, total_ms
from playledger.operators.artists import real_genres
from playledger.operators.ordering import (
    first_row_per_group,
    top_n_per_group,
    with_global_row_number,
)
from playledger.operators.sessions import sessionize_slots, session_slot
from playledger.scratch import materialize


def history_newest_first(history: DataFrame) -> DataFrame:
    """Add a global row number, `position`, to the history, ordered from the newest play to the oldest."""
    return with_global_row_number(history, [F.desc("played_at_utc"), "listener_id"])


def listener_top_tracks(history: DataFrame, limit: int = 50) -> DataFrame:
    """Return each listener's most played tracks, breaking ties by recency. Names come from the latest play."""
    tracks = (
        history.filter(F.col("track_id").isNotNull())
        .groupBy("listener_id", "track_id")
        .agg(
            F.max_by(F.struct("track_name", "artist"), "played_at_utc").alias("names"),
            F.count("*").alias("plays"),
            total_minutes().alias("minutes"),
            F.max("played_at_utc").alias("last_played_at"),
        )
    )
    ranked = top_n_per_group(
        tracks, ["listener_id"], [F.desc("plays"), F.desc("last_played_at")], limit
    )
    return ranked.select(
        "listener_id",
        "position",
        "track_id",
        "names.*",
        "plays",
        "minutes",
        "last_played_at",
    )


def daily_listening_summary(history: DataFrame) -> DataFrame:
    """Summarize plays, minutes and distinct tracks and artists per listener and UTC date, with rolling 7-day minutes."""
    daily = history.groupBy(
        "listener_id", utc_date("played_at_utc").alias("play_date")
    ).agg(
        F.count("*").alias("plays"),
        total_ms().alias("ms"),
        F.count_distinct("track_id").alias("tracks"),
        F.count_distinct("artist_id").alias("artists"),
        F.avg(F.col("explicit").cast("int")).alias("explicit_share"),
    )
    rolling_7d_window = (
        Window.partitionBy("listener_id")
        .orderBy(F.unix_date("play_date"))
        .rangeBetween(-6, 0)
    )
    return daily.select(
        "listener_id",
        "play_date",
        "plays",
        duration_minutes(F.col("ms")).alias("minutes"),
        "tracks",
        "artists",
        "explicit_share",
        duration_minutes(F.sum("ms").over(rolling_7d_window)).alias("minutes_7d"),
    )


def plays_by_weekday_hour(history: DataFrame) -> DataFrame:
    """Count each listener's plays by UTC weekday (1 is Monday) and hour, with their share of the listener's total."""
    weekday = (F.weekday(utc_date("played_at_utc")) + 1).alias("weekday")
    hourly = history.groupBy(
        "listener_id", weekday, utc_hour("played_at_utc").alias("hour")
    ).agg(F.count("*").alias("plays"), total_minutes().alias("minutes"))
    return hourly.withColumn(
        "share", F.col("plays") / F.sum("plays").over(Window.partitionBy("listener_id"))
    )


def listening_cube(history: DataFrame) -> DataFrame:
    """Aggregate plays by month, context and release decade, including all subtotals.

    `level` is the grouping id: a bitmask of rolled-up dimensions (4 = month, 2 = context, 1 = decade). Plays are
    pre-aggregated per listener and cube cell, so only those aggregates are expanded to the eight grouping sets.
    """
    month = utc_month("played_at_utc").alias("month")
    year = F.year("album_release_date")
    decade = (year - F.pmod(year, F.lit(10))).alias("decade")
    pre_aggregated = history.groupBy(month, "context_type", decade, "listener_id").agg(
        F.count("*").alias("plays"),
        total_ms().alias("ms"),
        F.sum(F.col("popularity").cast("double")).alias("popularity"),
        F.count("popularity").alias("rated"),
    )
    cube = pre_aggregated.cube("month", "context_type", "decade").agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("plays").alias("plays"),
        F.count_distinct("listener_id").alias("listeners"),
        total_minutes("ms").alias("minutes"),
        F.try_divide(F.sum("popularity"), F.sum("rated")).alias("mean_popularity"),
    )
    return cube.select("level", *(name for name in cube.columns if name != "level"))


def listening_sessions(history: DataFrame) -> DataFrame:
    """Sessionize plays and return each session's play count, minutes, distinct artists and initial context."""
    plays = history.withColumn("slot", session_slot("played_at_utc"))
    slot_bounds = plays.groupBy("listener_id", "slot").agg(
        F.min("played_at_utc").alias("first"), F.max("played_at_utc").alias("last")
    )
    return (
        plays.join(sessionize_slots(slot_bounds), ["listener_id", "slot"])
        .groupBy("listener_id", "session_start")
        .agg(
            F.max("played_at_utc").alias("session_end"),
            F.count("*").alias("plays"),
            total_minutes().alias("minutes"),
            F.count_distinct("artist_id").alias("artists"),
            F.min_by("context_type", "played_at_utc").alias("opening_context"),
        )
    )


def listening_streaks(history: DataFrame) -> DataFrame:
    """Return each listener's longest and current streaks of consecutive active days, as of the history's last date."""
    active_days = history.select(
        "listener_id", utc_date("played_at_utc").alias("day")
    ).distinct()
    # Gaps and islands: date minus row number is constant within a streak, so it identifies the streak.
    streak_id = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("listener_id").orderBy("day"))
    )
    last_date = history.agg(utc_date(F.max("played_at_utc"))).scalar()
    streaks = (
        active_days.withColumn("streak", streak_id)
        .groupBy("listener_id", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("start"),
            F.max("day").alias("end"),
        )
        .withColumn("is_current", F.col("end") == last_date)
    )
    return streaks.groupBy("listener_id").agg(
        F.sum("days").alias("active_days"),
        F.count("*").alias("streaks"),
        F.max("days").alias("longest_days"),
        F.min_by("start", F.struct(-F.col("days"), "start")).alias("longest_start"),
        F.max(F.when(F.col("is_current"), F.col("days")).otherwise(0)).alias(
            "current_days"
        ),
    )


def listener_retention(history: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping listeners by the week of their first play."""
    listener_weeks = history.select(
        "listener_id", utc_week("played_at_utc").alias("week")
    ).distinct()
    cohort_activity = (
        listener_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("listener_id"))
        )
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("listeners"))
    )
    # Fill the gap after each active week, up to the cohort's next active week or the end of the history.
    cohort_window = Window.partitionBy("cohort_week").orderBy("week")
    last_week = history.agg(utc_week(F.max("played_at_utc"))).scalar()
    gap_filled = (
        cohort_activity.withColumns(
            {
                "cohort_size": F.first("listeners").over(cohort_window),
                "next": F.lead("week").over(cohort_window),
            }
        )
        .withColumn("until", F.coalesce(F.date_sub("next", 7), last_week))
        .withColumn(
            "days_on",
            F.explode(F.sequence(F.lit(0), F.datediff("until", "week"), F.lit(7))),
        )
    )
    active_listeners = F.when(F.col("days_on") == 0, F.col("listeners")).otherwise(0)
    return gap_filled.select(
        "cohort_week",
        ((F.datediff("week", "cohort_week") + F.col("days_on")) / 7)
        .cast("int")
        .alias("weeks_since"),
        "cohort_size",
        active_listeners.alias("active_listeners"),
        (active_listeners / F.col("cohort_size")).alias("retention"),
    )


def monthly_listener_recap(history: DataFrame, genres: DataFrame) -> DataFrame:
    """Return each listener's monthly totals, top track, top artist, top genre and number of new artists."""
    group_keys = ["listener_id", "month"]

    def get_most_played(counts: DataFrame, column: str) -> DataFrame:
        top_rows = first_row_per_group(
            counts.filter(F.col(column).isNotNull()),
            group_keys,
            [F.desc("count"), column],
        )
        return top_rows.select(*group_keys, F.col(column).alias(f"top_{column}"))

    plays = history.withColumn("month", utc_month("played_at_utc"))
    artist_plays = materialize(
        plays.groupBy(*group_keys, "artist_id").agg(
            F.count("*").alias("count"), total_ms().alias("ms")
        )
    )
    with_genres = artist_plays.join(real_genres(genres), "artist_id")
    first_play_months = artist_plays.groupBy("listener_id", "artist_id").agg(
        F.min("month").alias("month")
    )
    metrics = [
        get_most_played(plays.groupBy(*group_keys, "track_id").count(), "track_id"),
        get_most_played(artist_plays, "artist_id"),
        get_most_played(
            with_genres.groupBy(*group_keys, "genre").agg(
                F.sum("count").alias("count")
            ),
            "genre",
        ),
        first_play_months.groupBy(*group_keys).agg(
            F.count("artist_id").alias("new_artists")
        ),
    ]
    recap = artist_plays.groupBy(*group_keys).agg(
        F.sum("count").alias("plays"), total_minutes("ms").alias("minutes")
    )
    for metric in metrics:
        recap = recap.join(metric, group_keys, "left")
    return recap.fillna(0, "new_artists")
