"""Flatten nested responses into rows.

Every array element produces a row, including null elements. Each row keeps its response's envelope and its
1-based `position` in the array, so that downstream steps can choose between duplicate records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.tags import UNKNOWN_GENRE, top_tag_names
from playledger.functions.times import observation_time, parse_played_at
from playledger.functions.tracks import (
    first_image_url,
    list_length,
    progress_percent,
    track_columns,
)


def _explode_entries(
    responses: DataFrame, payload_col: str, entries: Column | None = None
) -> DataFrame:
    """Explode the payload array, or `entries` derived from it, into one row per `entry`."""
    exploded = F.posexplode(payload_col if entries is None else entries).alias(
        "position", "entry"
    )
    return (
        responses.select("*", exploded)
        .withColumn("position", F.col("position") + 1)
        .drop(payload_col)
    )


def flatten_plays(polls: DataFrame) -> DataFrame:
    """Return one row per polled item. `played_at_utc` is null where `played_at` is malformed."""
    item = F.col("entry")
    columns = {
        "played_at_utc": parse_played_at(item["played_at"]),
        "context_type": item["context"]["type"],
        **track_columns(item["track"]),
    }
    return _explode_entries(polls, "items").withColumns(columns).drop("entry")


def flatten_play_times(polls: DataFrame, **track_fields: str) -> DataFrame:
    """Flatten like `flatten_plays`, extracting only the raw and parsed timestamps and the given track fields.

    Spark reads every field of an array's structs once two or more fields are used after the explode.
    Projecting the fields first lets it prune the others from the scan.
    """
    selected_fields = [
        F.col(f"items.track.{field}").alias(name)
        for name, field in track_fields.items()
    ]
    raw_plays = _explode_entries(
        polls,
        "items",
        F.arrays_zip(F.col("items.played_at").alias("played_at"), *selected_fields),
    )
    return raw_plays.select(
        "*", "entry.*", parse_played_at(F.col("entry.played_at")).alias("played_at_utc")
    ).drop("entry")


def rank_from_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page `entry` with its `rank`. Ranks match the service's, so a short page leaves a gap."""
    return _explode_entries(pages, "items").withColumn(
        "rank", F.col("page_offset").cast("bigint") + F.col("position")
    )


def flatten_top_tracks(pages: DataFrame) -> DataFrame:
    """Return one row per ranked track."""
    return (
        rank_from_pages(pages).withColumns(track_columns(F.col("entry"))).drop("entry")
    )


def flatten_top_artists(pages: DataFrame) -> DataFrame:
    """Return one row per ranked artist."""
    artist = F.col("entry")
    columns = {
        "artist": artist["name"],
        "artist_id": artist["id"],
        "artist_image_url": first_image_url(artist["images"]),
    }
    return rank_from_pages(pages).withColumns(columns).drop("entry")


def active_playback(polls: DataFrame) -> DataFrame:
    """Keep responses with a track loaded, whether playing or paused."""
    return polls.filter(F.col("item").isNotNull())


def flatten_playback(polls: DataFrame) -> DataFrame:
    """Return one row per playback response, excluding idle players."""
    columns = {
        "observed_at_utc": observation_time("fetched_at"),
        **track_columns(F.col("item")),
        **{f"device_{name}": F.col("device")[name] for name in ("id", "name", "type")},
        "progress_pct": progress_percent(
            F.col("progress_ms"), F.col("item.duration_ms")
        ),
    }
    return active_playback(polls).withColumns(columns).drop("item", "device")


def flatten_queue(polls: DataFrame) -> DataFrame:
    """Return one row per queued track. A track queued twice appears at both positions."""
    columns = {"queue_position": F.col("position"), **track_columns(F.col("entry"))}
    return _explode_entries(polls, "queue").withColumns(columns).drop("entry")


def flatten_devices(polls: DataFrame) -> DataFrame:
    """Return one row per listed device, with its response's timestamp."""
    return (
        _explode_entries(polls, "devices")
        .select("*", observation_time("fetched_at").alias("observed_at_utc"), "entry.*")
        .withColumnsRenamed({name: f"device_{name}" for name in ("id", "name", "type")})
        .drop("entry")
    )


def flatten_artist_tags(responses: DataFrame) -> DataFrame:
    """Return one row per top `tag` of each response. Responses without tags, including errors, get `UNKNOWN_GENRE`."""
    tags = top_tag_names(F.col("toptags"))
    tags_or_unknown = F.when(list_length(tags) > 0, tags).otherwise(
        F.array(F.lit(UNKNOWN_GENRE))
    )
    return _explode_entries(responses, "toptags", tags_or_unknown).withColumnRenamed(
        "entry", "tag"
    )
