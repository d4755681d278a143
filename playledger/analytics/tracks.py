"""Track analytics across all listeners: catalog, charts, skip rates and transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.times import utc_week
from playledger.operators.ordering import top_n_per_group
from playledger.operators.sessions import count_transitions, with_skipped


def _filter_plays_with_track_id(plays: DataFrame) -> DataFrame:
    """Return the plays that have a track ID. Local files have none."""
    return plays.filter(F.col("track_id").isNotNull())


def release_date_range(history: DataFrame) -> DataFrame:
    """Return one row with the `oldest` and `newest` album release dates played, or nulls if no date is known."""
    return history.agg(
        F.min("album_release_date").alias("oldest"),
        F.max("album_release_date").alias("newest"),
    )


def track_catalog(history: DataFrame) -> DataFrame:
    """Return one row per track with metadata from its latest play, its last non-null popularity and its totals."""
    plays = _filter_plays_with_track_id(history)
    recency_key = F.struct("played_at_utc", "listener_id")
    details = F.struct(
        "track_name",
        "artist",
        "artist_id",
        "album",
        "album_id",
        "album_release_date",
        "duration_ms",
    )
    tracks = plays.groupBy("track_id").agg(
        F.max_by(details, recency_key).alias("details"),
        F.max_by(
            "popularity", F.when(F.col("popularity").isNotNull(), recency_key)
        ).alias("popularity"),
        F.count("*").alias("plays"),
        F.min("played_at_utc").alias("first_played_at"),
        F.max("played_at_utc").alias("last_played_at"),
    )
    # Count listeners separately, or the details would be shuffled once per listener instead of once per track.
    listener_counts = plays.groupBy("track_id").agg(
        F.count_distinct("listener_id").alias("listeners")
    )
    return tracks.join(listener_counts, "track_id").select(
        "track_id",
        "details.*",
        "popularity",
        "plays",
        "listeners",
        "first_played_at",
        "last_played_at",
    )


def weekly_track_chart(history: DataFrame, limit: int = 50) -> DataFrame:
    """Return each week's most played tracks, with their previous week's position and their weeks on the chart."""
    weekly_counts = (
        _filter_plays_with_track_id(history)
        .groupBy(utc_week("played_at_utc").alias("week_start"), "track_id")
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("listener_id").alias("listeners"),
        )
    )
    chart = top_n_per_group(
        weekly_counts,
        ["week_start"],
        [F.desc("plays"), F.desc("listeners"), "track_id"],
        limit,
    )
    track_window = Window.partitionBy("track_id").orderBy(F.unix_date("week_start"))
    return chart.select(
        "week_start",
        "position",
        "track_id",
        "plays",
        "listeners",
        F.min("position")
        .over(track_window.rangeBetween(-7, -7))
        .alias("previous_position"),
        F.count("*").over(track_window).alias("weeks_on_chart"),
    )


def track_skip_rates(history: DataFrame) -> DataFrame:
    """Compute each track's skip rate over the plays whose skip status is known."""
    skip_counts = (
        _filter_plays_with_track_id(with_skipped(history))
        .groupBy("track_id")
        .agg(
            F.count("*").alias("plays"),
            F.count("skipped").alias("judged"),
            F.count_if("skipped").alias("skipped"),
        )
    )
    return skip_counts.withColumn("skip_rate", F.try_divide("skipped", "judged"))


def track_transitions(history: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequent next tracks for each track, with their transition probabilities."""
    transitions = count_transitions(history, "track_id")
    totals = transitions.groupBy("source").agg(F.sum("weight").alias("total"))
    return (
        top_n_per_group(transitions, ["source"], [F.desc("weight"), "target"], limit)
        .join(totals, "source")
        .select(
            F.col("source").alias("track_id"),
            "position",
            F.col("target").alias("next_track_id"),
            F.col("weight").alias("transitions"),
            (F.col("weight") / F.col("total")).alias("probability"),
        )
    )
