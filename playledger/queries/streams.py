"""Queries that run the streaming jobs directly on archived responses and return the final tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.model.feeds import ARTIST_TAGS, PLAY_POLLS, PLAYBACK_POLLS, Feed
from playledger.model.tables import ARTIST_GENRES, LISTENING_HISTORY, TOP_TRACKS
from playledger.operators.joins import union_all
from playledger.plans.player import DEVICES, PLAYBACK, QUEUE, PlayerSnapshot
from playledger.plans.rankings import RANKINGS
from playledger.queries.workspace import create_empty_store, create_store_from_archive
from playledger.scratch import new_folder
from playledger.sources.archive import read_feed
from playledger.sources.store import Store
from playledger.streaming import history, hourly, player, rankings, sessions, trending
from playledger.streaming.batches import read_archive_stream
from playledger.streaming.landed import StreamingJob
from playledger.streaming.ledger import DATE_COLUMN


def _run_streaming_job(
    job: StreamingJob, archive: str, feed: Feed, store: Store
) -> None:
    responses = read_archive_stream(store.spark, archive, feed)
    job(
        responses, store, new_folder(store.spark, "checkpoint"), None
    ).awaitTermination()


def stream_history(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the play polls into the listening history and return the updated table."""
    store = create_store_from_archive(spark, archive, LISTENING_HISTORY)
    _run_streaming_job(history.stream_history, archive, PLAY_POLLS, store)
    return store.read(LISTENING_HISTORY)


def stream_genre_enrichment(spark: SparkSession, archive: str) -> DataFrame:
    """Return the genre rows appended for artists in the play stream."""
    store = create_store_from_archive(spark, archive, ARTIST_GENRES)
    initial_version = store.version(ARTIST_GENRES).number
    job = partial(
        history.stream_genre_enrichment, read_feed(spark, archive, ARTIST_TAGS)
    )
    _run_streaming_job(job, archive, PLAY_POLLS, store)
    return store.read_appended(ARTIST_GENRES, initial_version)


def _run_snapshot_stream(
    spark: SparkSession, archive: str, snapshot: PlayerSnapshot
) -> DataFrame:
    store = create_empty_store(spark)
    _run_streaming_job(
        partial(player.stream_player_state, snapshot), archive, snapshot.feed, store
    )
    return store.read(snapshot.table)


def stream_current_playback(spark: SparkSession, archive: str) -> DataFrame:
    """Return each listener's playback state at the end of the stream."""
    return _run_snapshot_stream(spark, archive, PLAYBACK)


def stream_play_queue(spark: SparkSession, archive: str) -> DataFrame:
    """Return each listener's queue at the end of the stream."""
    return _run_snapshot_stream(spark, archive, QUEUE)


def stream_available_devices(spark: SparkSession, archive: str) -> DataFrame:
    """Return each listener's last known devices at the end of the stream."""
    return _run_snapshot_stream(spark, archive, DEVICES)


def stream_ranking_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the ranking pages and return the track and artist rankings with each list's refresh start time."""
    store = create_store_from_archive(
        spark, archive, *(ranking.table for ranking in RANKINGS)
    )
    page_streams = {
        ranking.feed: read_archive_stream(spark, archive, ranking.feed)
        for ranking in RANKINGS
    }
    rankings.stream_ranking_refresh(
        page_streams, store, new_folder(spark, "checkpoint")
    ).awaitTermination()
    rankings_df = union_all(
        rankings.read_streamed_ranking(ranking, store).withColumn(
            "table_name", F.lit(ranking.table.name)
        )
        for ranking in RANKINGS
    )
    return rankings_df.select(
        "table_name", *TOP_TRACKS.columns, "artist_image_url", "refresh_started_at"
    )


def stream_device_handoffs(spark: SparkSession, archive: str) -> DataFrame:
    """Return the events where a listener transferred playback to another device."""
    store = create_empty_store(spark)
    _run_streaming_job(player.stream_device_handoffs, archive, PLAYBACK_POLLS, store)
    return store.read(player.DEVICE_HANDOFFS).drop(DATE_COLUMN)


def stream_hourly_listening(spark: SparkSession, archive: str) -> DataFrame:
    """Return the play count, listener count and minutes played per UTC hour."""
    store = create_empty_store(spark)
    _run_streaming_job(hourly.stream_hourly_listening, archive, PLAY_POLLS, store)
    return hourly.hourly_listening(store)


def stream_listening_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Sessionize the polled plays and return the listening sessions."""
    store = create_empty_store(spark)
    _run_streaming_job(sessions.stream_listening_sessions, archive, PLAY_POLLS, store)
    return store.read(sessions.SESSIONS).drop(DATE_COLUMN)


def stream_trending_artists(spark: SparkSession, archive: str) -> DataFrame:
    """Return the ten most played artists in each seven-day sliding window."""
    store = create_empty_store(spark)
    _run_streaming_job(trending.stream_trending_artists, archive, PLAY_POLLS, store)
    return trending.trending_artists(store)
