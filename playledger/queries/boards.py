"""Dashboard queries for the service's rankings and the player state."""

from pyspark.sql import DataFrame, SparkSession

from playledger.analytics import player, rankings
from playledger.model.feeds import (
    DEVICE_POLLS,
    PLAY_POLLS,
    PLAYBACK_POLLS,
    QUEUE_POLLS,
    TOP_TRACK_PAGES,
)
from playledger.model.tables import TOP_ARTISTS, TOP_TRACKS
from playledger.sources.archive import read_feed, read_genres, read_history, read_table


def top_track_movement(spark: SparkSession, archive: str) -> DataFrame:
    """Return rank changes between the stored and newly fetched top tracks, including new and dropped tracks."""
    pages = read_feed(spark, archive, TOP_TRACK_PAGES)
    return rankings.top_track_movement(read_table(spark, archive, TOP_TRACKS), pages)


def top_artist_ranges(spark: SparkSession, archive: str) -> DataFrame:
    """Return each top artist's short-, medium- and long-term ranks, with a summary of their ranked tracks."""
    return rankings.top_artist_ranges(
        read_table(spark, archive, TOP_ARTISTS), read_table(spark, archive, TOP_TRACKS)
    )


def top_genres_by_range(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top 10 genres per listener and time range."""
    return rankings.top_genres_by_range(
        read_table(spark, archive, TOP_ARTISTS), read_genres(spark, archive)
    )


def ranking_vs_plays(spark: SparkSession, archive: str) -> DataFrame:
    """Compare the service's top track ranks with ranks by recorded play count."""
    return rankings.ranking_vs_plays(
        read_table(spark, archive, TOP_TRACKS), read_history(spark, archive)
    )


def queue_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Return each listener's next track and the number of tracks queued after it."""
    return player.queue_summary(read_feed(spark, archive, QUEUE_POLLS))


def now_playing_board(spark: SparkSession, archive: str) -> DataFrame:
    """Return each listener's current track with its genres, play count and best rank, plus the next track."""
    return player.now_playing_board(
        read_feed(spark, archive, PLAYBACK_POLLS),
        read_feed(spark, archive, QUEUE_POLLS),
        read_history(spark, archive),
        read_genres(spark, archive),
        read_table(spark, archive, TOP_TRACKS),
    )


def play_devices(spark: SparkSession, archive: str) -> DataFrame:
    """Attribute each polled play to its most likely device."""
    return player.attribute_plays_to_devices(
        read_feed(spark, archive, PLAY_POLLS), read_feed(spark, archive, PLAYBACK_POLLS)
    )


def queue_follow_through(spark: SparkSession, archive: str) -> DataFrame:
    """Return the queue-to-play conversion rate for each queue position."""
    return player.queue_conversion_rates(
        read_feed(spark, archive, QUEUE_POLLS), read_feed(spark, archive, PLAY_POLLS)
    )


def device_inventory(spark: SparkSession, archive: str) -> DataFrame:
    """Return every device observed for each listener."""
    return player.device_inventory(read_feed(spark, archive, DEVICE_POLLS))
