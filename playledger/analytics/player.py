"""Reports built from player polls: current playback, device usage and queue conversion."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.tracks import list_length, primary_artist
from playledger.operators.flatten import (
    flatten_devices,
    flatten_play_times,
    flatten_playback,
)
from playledger.operators.joins import join_summary
from playledger.operators.ordering import as_of_join, get_latest_responses
from playledger.operators.plays import filter_valid_timestamps
from playledger.scratch import materialize

# As-of join tolerances: the maximum time from a device observation to a play, and from a queue poll to a play.
DEVICE_LOOKBACK = timedelta(minutes=30)
QUEUE_HORIZON = timedelta(hours=2)


def queue_summary(queue_polls: DataFrame) -> DataFrame:
    """Return the next track and the number queued after it for each listener whose latest queue is not empty."""
    next_track = F.get("queue", 0)
    summaries = queue_polls.withColumns(
        {
            "track_name": next_track["name"],
            "artist": primary_artist(next_track["artists"])["name"],
            "more_queued": list_length("queue.name").cast("bigint") - 1,
        }
    )
    latest = get_latest_responses(summaries, "listener_id")
    return latest.filter(F.col("more_queued") >= 0).select(
        "listener_id", "track_name", "artist", "more_queued"
    )


def now_playing_board(
    playback_polls: DataFrame,
    queue_polls: DataFrame,
    history: DataFrame,
    genres: DataFrame,
    top_tracks: DataFrame,
) -> DataFrame:
    """Enrich each listener's current track with genres, queue details and the listener's play count and best rank."""
    join_keys = ["listener_id", "track_id"]
    display_cols = [*join_keys, "track_name", "artist", "device_name", "is_playing"]
    now_playing = materialize(
        flatten_playback(get_latest_responses(playback_polls, "listener_id")).select(
            *display_cols, "artist_id"
        )
    )
    history, top_tracks = (
        df.join(now_playing, join_keys, "left_semi") for df in (history, top_tracks)
    )
    queues = queue_summary(queue_polls).select(
        "listener_id",
        F.col("track_name").alias("next_track_name"),
        (F.col("more_queued") + 1).alias("queued"),
    )
    genre_list = F.array_join(F.sort_array(F.collect_list("genre")), "|").alias(
        "genres"
    )
    play_counts = history.groupBy(*join_keys).agg(F.count("*").alias("stored_plays"))
    ranks = top_tracks.groupBy(*join_keys).agg(F.min("rank").alias("best_rank"))
    enriched = (
        now_playing.join(queues, "listener_id", "left")
        .join(play_counts, join_keys, "left")
        .join(ranks, join_keys, "left")
    )
    return (
        join_summary(
            enriched, genres.groupBy("artist_id").agg(genre_list), "artist_id", "left"
        )
        .fillna(0, ["queued", "stored_plays"])
        .select(
            *display_cols,
            "genres",
            "next_track_name",
            "queued",
            "stored_plays",
            "best_rank"
        )
    )


def attribute_plays_to_devices(
    play_polls: DataFrame, playback_polls: DataFrame
) -> DataFrame:
    """Attribute each polled play to the listener's last observed device within `DEVICE_LOOKBACK`, if any."""
    plays = (
        filter_valid_timestamps(flatten_play_times(play_polls))
        .selectExpr("listener_id", "played_at_utc as time")
        .distinct()
    )
    observations = playback_polls.filter(F.col("device").isNotNull()).select(
        "listener_id",
        F.col("fetched_at").alias("time"),
        "response_id",
        "device.id",
        "device.type",
    )
    return as_of_join(
        plays, observations, ["listener_id"], "time", DEVICE_LOOKBACK
    ).select(
        "listener_id",
        F.col("time").alias("played_at_utc"),
        F.col("match.id").alias("device_id"),
        F.col("match.type").alias("device_type"),
        F.col("match.time").alias("seen_at"),
    )


def queue_conversion_rates(queue_polls: DataFrame, play_polls: DataFrame) -> DataFrame:
    """Compute the fraction of queued tracks played within `QUEUE_HORIZON`, by queue position."""
    join_keys = ["listener_id", "track_id"]
    queued = queue_polls.selectExpr(
        "*", "posexplode(queue.id) as (ahead, track_id)"
    ).selectExpr(
        *join_keys, "fetched_at as time", "response_id", "ahead + 1 as queue_position"
    )
    played = flatten_play_times(play_polls, track_id="id").select(
        *join_keys, F.col("played_at_utc").alias("time")
    )
    queued = queued.dropna().distinct()
    played = played.dropna().distinct()
    entries = as_of_join(queued, played, join_keys, "time", QUEUE_HORIZON, forward=True)
    counts = entries.groupBy("queue_position").agg(
        F.count("*").alias("entries"), F.count("match").alias("followed")
    )
    return counts.withColumn("follow_rate", F.col("followed") / F.col("entries"))


def device_inventory(device_polls: DataFrame) -> DataFrame:
    """Summarize every device observed for each listener, including offline devices no longer in the snapshot."""
    with_ids = device_polls.withColumn("listed_ids", F.col("devices.id"))
    is_first_occurrence = F.array_position("listed_ids", F.col("device_id")) == F.col(
        "position"
    )
    attribute_cols = ["device_name", "device_type", "is_active", "volume_percent"]
    observations = flatten_devices(with_ids).filter(is_first_occurrence)
    observations = observations.select(
        "listener_id", "device_id", "response_id", "fetched_at", *attribute_cols
    ).distinct()
    recency_key = F.struct("fetched_at", "response_id")
    return observations.groupBy("listener_id", "device_id").agg(
        F.max_by("device_name", recency_key).alias("device_name"),
        F.max_by("device_type", recency_key).alias("device_type"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
        F.count("*").alias("sightings"),
        F.count_if("is_active").alias("active_sightings"),
        F.avg("volume_percent").alias("mean_volume"),
    )
