"""Queries that each run a single pipeline stage and return its output from the store."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.times import as_utc
from playledger.model.feeds import ARTIST_TAGS, PLAY_POLLS
from playledger.model.tables import (
    ARTIST_GENRES,
    LISTENING_HISTORY,
    RECENTLY_PLAYED,
    TABLE_REFRESH_LOG,
    Table,
)
from playledger.operators.joins import union_all
from playledger.operators.plays import deduplicate_plays, new_plays
from playledger.plans import genres, history
from playledger.plans.compaction import compact
from playledger.plans.player import (
    DEVICES,
    PLAYBACK,
    QUEUE,
    PlayerSnapshot,
    refresh_snapshot,
)
from playledger.plans.rankings import (
    ARTIST_RANKING,
    RANKINGS,
    TRACK_RANKING,
    Ranking,
    log_refresh,
    refresh_ranking,
)
from playledger.plans.summaries import get_history_index
from playledger.queries.workspace import (
    ARCHIVED_TABLES,
    RANKING_RUN_TIME,
    create_empty_store,
    create_store_from_archive,
)
from playledger.sources.archive import read_feed
from playledger.sources.store import Store

# Default `fetched_at` cutoff for splitting responses into two batches.
SECOND_RUN_START = datetime(2024, 4, 5, tzinfo=UTC)


def refresh_recent_plays(spark: SparkSession, archive: str) -> DataFrame:
    """Refresh and return the snapshot of each listener's 50 most recent plays."""
    store = create_empty_store(spark)
    history.refresh_recent_plays(read_feed(spark, archive, PLAY_POLLS), store)
    return store.read(RECENTLY_PLAYED)


def ingest_history(spark: SparkSession, archive: str) -> DataFrame:
    """Merge overlapping polls into the history and return the full table."""
    store = create_store_from_archive(spark, archive, LISTENING_HISTORY)
    history.ingest_history(read_feed(spark, archive, PLAY_POLLS), store)
    return store.read(LISTENING_HISTORY)


def ingest_history_with_index(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest polls using the latest-play index to avoid scanning old dates, and return the appended plays."""
    store = create_store_from_archive(spark, archive, LISTENING_HISTORY)
    get_history_index(store)
    base_version = store.version(LISTENING_HISTORY).number
    history.ingest_history(read_feed(spark, archive, PLAY_POLLS), store)
    return store.read_appended(LISTENING_HISTORY, base_version)


def replay_history(spark: SparkSession, archive: str) -> DataFrame:
    """Store only the recent plays, replay them into the history, and summarize the result per listener."""
    store = create_store_from_archive(spark, archive, LISTENING_HISTORY)
    history.refresh_recent_plays(read_feed(spark, archive, PLAY_POLLS), store)
    base_version = store.version(LISTENING_HISTORY).number
    history.replay_history(store)
    plays_by_metric = {
        "replayed": store.read(RECENTLY_PLAYED),
        "inserted": store.read_appended(LISTENING_HISTORY, base_version),
        "history_rows": store.read(LISTENING_HISTORY),
    }
    plays = union_all(
        df.withColumn("part", F.lit(metric)) for metric, df in plays_by_metric.items()
    )
    count_exprs = [
        F.count_if(F.col("part") == metric).alias(metric) for metric in plays_by_metric
    ]
    return plays.groupBy("listener_id").agg(
        *count_exprs, F.max("played_at_utc").alias("last_played_at")
    )


def append_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Append polled plays that are not yet in the history and return the total play count per date."""
    store = create_store_from_archive(spark, archive, LISTENING_HISTORY)
    polled_plays = deduplicate_plays(read_feed(spark, archive, PLAY_POLLS))
    store.append(
        LISTENING_HISTORY, new_plays(polled_plays, store.read(LISTENING_HISTORY))
    )
    return (
        store.read(LISTENING_HISTORY)
        .groupBy("played_at_date_utc")
        .agg(F.count("*").alias("plays"))
    )


def enrich_genres(spark: SparkSession, archive: str) -> DataFrame:
    """Add genres for untagged artists and return the full genre table; `is_new` flags the appended rows."""
    store = create_store_from_archive(spark, archive, *ARCHIVED_TABLES)
    existing = store.read(ARTIST_GENRES)
    base_version = store.version(ARTIST_GENRES).number
    genres.enrich_genres(read_feed(spark, archive, ARTIST_TAGS), store)
    appended = store.read_appended(ARTIST_GENRES, base_version)
    return existing.withColumn("is_new", F.lit(False)).unionByName(
        appended.withColumn("is_new", F.lit(True))
    )


def cluster_table(
    spark: SparkSession, archive: str, table: Table = ARTIST_GENRES
) -> DataFrame:
    """Compact a table into sorted files and return it. The rows are unchanged."""
    store = create_store_from_archive(spark, archive, table)
    compact(store, table)
    return store.read(table)


def _refresh_and_read_ranking(
    spark: SparkSession, archive: str, ranking: Ranking, as_of: datetime
) -> DataFrame:
    store = create_store_from_archive(spark, archive, ranking.table)
    refresh_ranking(ranking, read_feed(spark, archive, ranking.feed), as_of, store)
    return store.read(ranking.table)


def refresh_top_tracks(
    spark: SparkSession, archive: str, as_of: datetime = RANKING_RUN_TIME
) -> DataFrame:
    """Refresh the top tracks from the fetched pages and return the full table."""
    return _refresh_and_read_ranking(spark, archive, TRACK_RANKING, as_of)


def refresh_top_artists(
    spark: SparkSession, archive: str, as_of: datetime = RANKING_RUN_TIME
) -> DataFrame:
    """Refresh the top artists from the fetched pages and return the full table."""
    return _refresh_and_read_ranking(spark, archive, ARTIST_RANKING, as_of)


def upsert_refresh_log(spark: SparkSession, archive: str) -> DataFrame:
    """Rebuild the refresh log by upserting each ranking's earliest page fetch time, then its latest."""
    store = create_empty_store(spark)
    for ranking in RANKINGS:
        pages = read_feed(spark, archive, ranking.feed)
        for epoch_secs in pages.agg(
            F.unix_seconds(F.min("fetched_at")), F.unix_seconds(F.max("fetched_at"))
        ).first():
            if epoch_secs is not None:
                log_refresh(
                    store, ranking.table, datetime.fromtimestamp(epoch_secs, UTC)
                )
    return store.read(TABLE_REFRESH_LOG)


def _refresh_and_read_snapshot(
    spark: SparkSession, archive: str, snapshot: PlayerSnapshot
) -> DataFrame:
    store = create_empty_store(spark)
    refresh_snapshot(snapshot, read_feed(spark, archive, snapshot.feed), store)
    return store.read(snapshot.table)


def refresh_current_playback(spark: SparkSession, archive: str) -> DataFrame:
    """Refresh and return each listener's current playback; idle listeners have no row."""
    return _refresh_and_read_snapshot(spark, archive, PLAYBACK)


def refresh_play_queue(spark: SparkSession, archive: str) -> DataFrame:
    """Refresh and return each listener's play queue."""
    return _refresh_and_read_snapshot(spark, archive, QUEUE)


def refresh_available_devices(spark: SparkSession, archive: str) -> DataFrame:
    """Refresh and return each listener's last known devices."""
    return _refresh_and_read_snapshot(spark, archive, DEVICES)


def _load_in_two_batches(
    polls: DataFrame,
    load_batch: Callable[[DataFrame, Store], None],
    table: Table,
    cutoff: datetime,
) -> DataFrame:
    store = create_empty_store(polls.sparkSession)
    in_first_batch = F.col("fetched_at") < as_utc(cutoff)
    load_batch(polls.filter(in_first_batch), store)
    load_batch(polls.filter(~in_first_batch), store)
    return store.read(table)


def replace_snapshot(
    spark: SparkSession, archive: str, cutoff: datetime = SECOND_RUN_START
) -> DataFrame:
    """Load recent plays in two batches; the second overwrites only listeners with plays in that batch."""
    return _load_in_two_batches(
        read_feed(spark, archive, PLAY_POLLS),
        history.refresh_recent_plays,
        RECENTLY_PLAYED,
        cutoff,
    )


def clear_snapshot_if_empty(
    spark: SparkSession, archive: str, cutoff: datetime = SECOND_RUN_START
) -> DataFrame:
    """Load queues in two batches; an empty queue in the second clears the listener's stored queue."""
    return _load_in_two_batches(
        read_feed(spark, archive, QUEUE.feed),
        partial(refresh_snapshot, QUEUE),
        QUEUE.table,
        cutoff,
    )


def keep_snapshot_if_empty(
    spark: SparkSession, archive: str, cutoff: datetime = SECOND_RUN_START
) -> DataFrame:
    """Load devices in two batches; an empty list in the second preserves the listener's stored devices."""
    polls = read_feed(spark, archive, DEVICES.feed)
    return _load_in_two_batches(
        polls, partial(refresh_snapshot, DEVICES), DEVICES.table, cutoff
    )
