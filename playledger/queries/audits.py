"""Data quality checks on the feeds and reconciliations between the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from playledger.analytics import artists, genres, polls, quality
from playledger.model.feeds import ARTIST_TAGS, PLAY_POLLS
from playledger.model.tables import ARTIST_GENRES, ARTIST_SOURCES, LISTENING_HISTORY
from playledger.operators import artists as known
from playledger.operators.constraints import DERIVED_COLUMNS
from playledger.operators.joins import union_all
from playledger.operators.refreshes import find_incomplete_refreshes
from playledger.plans.rankings import RANKINGS, Ranking
from playledger.sources.archive import (
    read_feed,
    read_feeds,
    read_genres,
    read_history,
    read_table,
)


def primary_key_violations(spark: SparkSession, archive: str) -> DataFrame:
    """Find primary keys that would be duplicated if incoming rows were loaded as is."""
    return quality.incoming_key_violations(read_feeds(spark, archive))


def column_violations(spark: SparkSession, archive: str) -> DataFrame:
    """Count the incoming values that violate each not-null and max-length constraint."""
    return quality.incoming_column_violations(read_feeds(spark, archive))


def table_statistics(spark: SparkSession, archive: str) -> DataFrame:
    """Compute exact column statistics for the history and genre tables, excluding derived columns."""
    return union_all(
        quality.table_statistics(
            read_table(spark, archive, table).drop(*DERIVED_COLUMNS), table.name
        )
        for table in (LISTENING_HISTORY, ARTIST_GENRES)
    )


def feed_freshness(spark: SparkSession, archive: str) -> DataFrame:
    """Report freshness and the number of late and duplicate responses per feed and listener."""
    return quality.feed_freshness(read_feeds(spark, archive))


def poll_load_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Return each poll's item count, new play count and the listener's history row count after loading it."""
    return polls.poll_load_counts(
        read_feed(spark, archive, PLAY_POLLS), read_history(spark, archive)
    )


def poll_gap_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Find gaps where plays were probably lost because activity between two polls exceeded the per-poll limit."""
    return polls.poll_gap_audit(
        read_feed(spark, archive, PLAY_POLLS), read_history(spark, archive)
    )


def poll_interval_advice(spark: SparkSession, archive: str) -> DataFrame:
    """Return each listener's longest lossless polling interval and the number of plays a daily poll could miss."""
    return polls.recommend_poll_intervals(read_history(spark, archive))


def conflicting_plays(spark: SparkSession, archive: str) -> DataFrame:
    """Find plays with conflicting track ids across the polls and the history."""
    return polls.conflicting_plays(
        read_feed(spark, archive, PLAY_POLLS), read_history(spark, archive)
    )


def unfinished_ranking_refreshes(spark: SparkSession, archive: str) -> DataFrame:
    """Find ranking refreshes left incomplete by a rate limit or a failed page, so that they can be retried."""

    def find_incomplete(ranking: Ranking) -> DataFrame:
        incomplete_refreshes = find_incomplete_refreshes(
            read_feed(spark, archive, ranking.feed), ranking.depth
        )
        return incomplete_refreshes.selectExpr(f"'{ranking.feed.name}' as feed", "*")

    return union_all(map(find_incomplete, RANKINGS))


def genre_count_per_artist(spark: SparkSession, archive: str) -> DataFrame:
    """Count the genres stored for each artist."""
    return genres.genre_count_per_artist(read_genres(spark, archive))


def single_genre_artists(spark: SparkSession, archive: str) -> DataFrame:
    """Find artists with exactly one genre."""
    return genres.single_genre_artists(read_genres(spark, archive))


def artists_missing_genres(spark: SparkSession, archive: str) -> DataFrame:
    """Find played or ranked artists that have no genre row yet."""
    candidates = known.known_artists(
        *(read_table(spark, archive, table) for table in ARTIST_SOURCES)
    )
    return known.artists_missing_genres(candidates, read_genres(spark, archive))


def orphan_genre_artists(spark: SparkSession, archive: str) -> DataFrame:
    """Find tagged artists that do not appear in any play or ranking."""
    artist_ids = known.known_artist_ids(
        *(read_table(spark, archive, table) for table in ARTIST_SOURCES)
    )
    history = read_history(spark, archive)
    return genres.orphan_genre_artists(read_genres(spark, archive), artist_ids, history)


def stale_genres(spark: SparkSession, archive: str) -> DataFrame:
    """Return the differences between the stored genres and the tag service's latest replies."""
    return genres.stale_genres(
        read_genres(spark, archive), read_feed(spark, archive, ARTIST_TAGS)
    )


def namesake_artists(spark: SparkSession, archive: str) -> DataFrame:
    """Find distinct artists that share a name and therefore receive the same tags."""
    return artists.artist_name_collisions(
        *(
            read_table(spark, archive, table)
            for table in (*ARTIST_SOURCES, ARTIST_GENRES)
        )
    )
