"""Dashboard reports on the listening history."""

from pyspark.sql import DataFrame, SparkSession

from playledger.analytics import artists, genres, listeners, tracks
from playledger.model.feeds import PLAY_POLLS
from playledger.sources.archive import read_feed, read_genres, read_history


def history_newest_first(spark: SparkSession, archive: str) -> DataFrame:
    """Return the full history sorted by play time, descending."""
    return listeners.history_newest_first(read_history(spark, archive))


def release_date_range(spark: SparkSession, archive: str) -> DataFrame:
    """Return the earliest and latest album release dates in the history."""
    return tracks.release_date_range(read_history(spark, archive))


def listener_top_tracks(spark: SparkSession, archive: str) -> DataFrame:
    """Return each listener's top 50 tracks by play count."""
    return listeners.listener_top_tracks(read_history(spark, archive))


def daily_listening_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Return daily play counts, listening minutes and variety metrics per listener."""
    return listeners.daily_listening_summary(read_history(spark, archive))


def listening_clock(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate each listener's plays by weekday and hour."""
    return listeners.plays_by_weekday_hour(read_history(spark, archive))


def listening_cube(spark: SparkSession, archive: str) -> DataFrame:
    """Return a cube of totals by month, context and release decade, including all subtotals."""
    return listeners.listening_cube(read_history(spark, archive))


def listening_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Sessionize each listener's plays into periods of continuous listening."""
    return listeners.listening_sessions(read_history(spark, archive))


def listening_streaks(spark: SparkSession, archive: str) -> DataFrame:
    """Return each listener's longest and current streaks of consecutive listening days."""
    return listeners.listening_streaks(read_history(spark, archive))


def listener_retention(spark: SparkSession, archive: str) -> DataFrame:
    """Compute retention for weekly cohorts of new listeners."""
    return listeners.listener_retention(read_history(spark, archive))


def monthly_listener_recap(spark: SparkSession, archive: str) -> DataFrame:
    """Return each listener's monthly totals, favourites and discoveries."""
    return listeners.monthly_listener_recap(
        read_history(spark, archive), read_genres(spark, archive)
    )


def listener_genre_mix(spark: SparkSession, archive: str) -> DataFrame:
    """Return each listener's genre distribution."""
    return genres.listener_genre_mix(
        read_history(spark, archive), read_genres(spark, archive)
    )


def weekly_genre_trends(spark: SparkSession, archive: str) -> DataFrame:
    """Return weekly play counts, listener counts and growth per genre."""
    return genres.weekly_genre_trends(
        read_history(spark, archive), read_genres(spark, archive)
    )


def genre_pairs(spark: SparkSession, archive: str) -> DataFrame:
    """Return pairs of genres that co-occur on the same artists."""
    return genres.genre_cooccurrence(read_genres(spark, archive))


def track_catalog(spark: SparkSession, archive: str) -> DataFrame:
    """Return one row per played track with its latest metadata."""
    return tracks.track_catalog(read_history(spark, archive))


def weekly_track_chart(spark: SparkSession, archive: str) -> DataFrame:
    """Return each week's top 50 tracks by play count."""
    return tracks.weekly_track_chart(read_history(spark, archive))


def track_skip_rates(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the skip rate of each track."""
    return tracks.track_skip_rates(read_history(spark, archive))


def track_transitions(spark: SparkSession, archive: str) -> DataFrame:
    """Return the five most frequent next tracks for each track."""
    return tracks.track_transitions(read_history(spark, archive))


def artist_name_history(spark: SparkSession, archive: str) -> DataFrame:
    """Return each artist's names with their validity periods."""
    return artists.artist_name_history(read_history(spark, archive))


def artist_top_listeners(spark: SparkSession, archive: str) -> DataFrame:
    """Return each artist's top 10 listeners."""
    return artists.artist_top_listeners(read_history(spark, archive))


def featured_artist_credits(spark: SparkSession, archive: str) -> DataFrame:
    """Count each artist's polled plays as lead artist and as featured artist."""
    return artists.featured_artist_credits(read_feed(spark, archive, PLAY_POLLS))
