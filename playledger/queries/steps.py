"""Read-only queries that run individual pipeline transformations so their output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions import tags, times, tracks
from playledger.model import feeds, tables
from playledger.operators import artists, constraints, flatten, plays
from playledger.operators.constraints import select_table_columns
from playledger.plans.rankings import TRACK_RANKING
from playledger.queries.workspace import create_store_from_archive
from playledger.sources.archive import (
    archive_path,
    read_feed,
    read_genres,
    read_history,
    read_table,
)

_POLL_ITEM_KEY = ("response_id", "position")


def _read_polled_items(spark: SparkSession, archive: str) -> DataFrame:
    return flatten.flatten_plays(read_feed(spark, archive, feeds.PLAY_POLLS))


def _read_artist_tables(spark: SparkSession, archive: str) -> list[DataFrame]:
    return [read_table(spark, archive, table) for table in tables.ARTIST_SOURCES]


def scan_table(
    spark: SparkSession, archive: str, table: tables.Table = tables.TOP_TRACKS
) -> DataFrame:
    """Read all rows of a stored table, including its derived columns."""
    return create_store_from_archive(spark, archive, table).read(table)


def conform_schema(spark: SparkSession, archive: str) -> DataFrame:
    """Conform the archived history to the declared columns, types and precision, regardless of its source schema."""
    table = tables.LISTENING_HISTORY
    return constraints.conform_schema(
        spark.read.parquet(archive_path(archive, table.name)), table
    )


def flatten_plays(spark: SparkSession, archive: str) -> DataFrame:
    """Flatten polled items into history rows, without dropping invalid timestamps or duplicates."""
    return select_table_columns(
        _read_polled_items(spark, archive), tables.LISTENING_HISTORY
    )


def flatten_top_tracks(spark: SparkSession, archive: str) -> DataFrame:
    """Flatten all top-track pages into ranked rows."""
    pages = read_feed(spark, archive, feeds.TOP_TRACK_PAGES)
    return select_table_columns(flatten.flatten_top_tracks(pages), tables.TOP_TRACKS)


def flatten_top_artists(spark: SparkSession, archive: str) -> DataFrame:
    """Flatten all top-artist pages into ranked rows."""
    pages = read_feed(spark, archive, feeds.TOP_ARTIST_PAGES)
    return select_table_columns(flatten.flatten_top_artists(pages), tables.TOP_ARTISTS)


def active_playback(spark: SparkSession, archive: str) -> DataFrame:
    """Return playback responses that have a track loaded, including paused ones."""
    active_polls = flatten.active_playback(
        read_feed(spark, archive, feeds.PLAYBACK_POLLS)
    )
    return active_polls.select(*feeds.PLAYBACK_POLLS.envelope, "is_playing")


def flatten_playback(spark: SparkSession, archive: str) -> DataFrame:
    """Flatten each active playback response into a snapshot row."""
    polls = read_feed(spark, archive, feeds.PLAYBACK_POLLS)
    return select_table_columns(
        flatten.flatten_playback(polls), tables.CURRENT_PLAYBACK
    )


def flatten_queue(spark: SparkSession, archive: str) -> DataFrame:
    """Flatten each queue poll into one snapshot row per queued track."""
    return select_table_columns(
        flatten.flatten_queue(read_feed(spark, archive, feeds.QUEUE_POLLS)),
        tables.PLAY_QUEUE,
    )


def flatten_devices(spark: SparkSession, archive: str) -> DataFrame:
    """Flatten each device poll into one snapshot row per device."""
    polls = read_feed(spark, archive, feeds.DEVICE_POLLS)
    return select_table_columns(
        flatten.flatten_devices(polls), tables.AVAILABLE_DEVICES
    )


def flatten_artist_tags(spark: SparkSession, archive: str) -> DataFrame:
    """Flatten each response's top tags, falling back to the unknown genre if it has none."""
    return flatten.flatten_artist_tags(read_feed(spark, archive, feeds.ARTIST_TAGS))


def rank_from_pages(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each top-artist entry's rank from the page offset and its position in the page."""
    ranked_entries = flatten.rank_from_pages(
        read_feed(spark, archive, feeds.TOP_ARTIST_PAGES)
    )
    return ranked_entries.select(
        *_POLL_ITEM_KEY, "page_offset", "rank", F.col("entry.id").alias("artist_id")
    )


def cap_rankings(spark: SparkSession, archive: str) -> DataFrame:
    """Return the most recently fetched top tracks, up to the rank limit."""
    return TRACK_RANKING.rows(read_feed(spark, archive, feeds.TOP_TRACK_PAGES)).select(
        *tables.RANK_KEY, "track_id"
    )


def new_plays(spark: SparkSession, archive: str) -> DataFrame:
    """Return the deduplicated polled plays that are not yet in the history."""
    polled_plays = plays.deduplicate_plays(read_feed(spark, archive, feeds.PLAY_POLLS))
    return plays.new_plays(polled_plays, read_history(spark, archive))


def latest_plays(spark: SparkSession, archive: str) -> DataFrame:
    """Return each listener's 50 most recent plays from the history."""
    return plays.get_latest_plays(read_history(spark, archive))


def distinct_artists(spark: SparkSession, archive: str) -> DataFrame:
    """Return the distinct artist ID and name pairs in the history."""
    return artists.known_artists(read_history(spark, archive))


def known_artists(spark: SparkSession, archive: str) -> DataFrame:
    """Return the distinct artist ID and name pairs across the history and ranking tables."""
    return artists.known_artists(*_read_artist_tables(spark, archive))


def known_artist_ids(spark: SparkSession, archive: str) -> DataFrame:
    """Return the distinct artist IDs across the history and ranking tables."""
    return artists.known_artist_ids(*_read_artist_tables(spark, archive))


def lookup_artist_tags(spark: SparkSession, archive: str) -> DataFrame:
    """Look up candidate genres for untagged artists in the latest tag responses, without validating them."""
    untagged_artists = artists.artists_missing_genres(
        known_artists(spark, archive), read_genres(spark, archive)
    )
    return artists.lookup_artist_tags(
        untagged_artists,
        artists.get_latest_replies(read_feed(spark, archive, feeds.ARTIST_TAGS)),
    )


def dedupe_genres(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate the candidate genres for untagged artists to one row per artist ID and genre."""
    return artists.dedupe_genres(lookup_artist_tags(spark, archive))


def first_tags(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top five tags of each response, without normalization."""
    top_tag = F.explode(tags.top_tag_names(F.col("toptags"))).alias("tag")
    return read_feed(spark, archive, feeds.ARTIST_TAGS).select(
        "response_id", "artist", top_tag
    )


def normalize_genre(spark: SparkSession, archive: str) -> DataFrame:
    """Return each distinct tag with its normalized genre and occurrence count."""
    raw_tags = read_feed(spark, archive, feeds.ARTIST_TAGS).select(
        F.explode("toptags.tag.name").alias("tag")
    )
    return raw_tags.groupBy("tag").agg(
        tags.normalize_genre("tag").alias("genre"), F.count("*").alias("mentions")
    )


def primary_artist(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the primary artist of each polled item."""
    items = flatten.flatten_play_times(
        read_feed(spark, archive, feeds.PLAY_POLLS), artists="artists"
    )
    artist = tracks.primary_artist("artists")
    return items.select(
        *_POLL_ITEM_KEY, artist["id"].alias("artist_id"), artist["name"].alias("artist")
    )


def first_image_url(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the album art URL of each polled item."""
    items = flatten.flatten_play_times(
        read_feed(spark, archive, feeds.PLAY_POLLS), images="album.images"
    )
    return items.select(
        *_POLL_ITEM_KEY, tracks.first_image_url("images").alias("album_art_url")
    )


def optional_fields(spark: SparkSession, archive: str) -> DataFrame:
    """Select the optional fields of each polled item, which are null when the API omits them."""
    return _read_polled_items(spark, archive).select(
        *_POLL_ITEM_KEY, "context_type", "popularity", "explicit"
    )


def parse_played_at(spark: SparkSession, archive: str) -> DataFrame:
    """Return the raw and parsed play timestamp of each polled item."""
    items = flatten.flatten_play_times(read_feed(spark, archive, feeds.PLAY_POLLS))
    return items.select(*_POLL_ITEM_KEY, "played_at", "played_at_utc")


def parse_release_date(spark: SparkSession, archive: str) -> DataFrame:
    """Return each distinct release date string in the polls with its parsed date and occurrence count."""
    raw_dates = read_feed(spark, archive, feeds.PLAY_POLLS).select(
        F.explode("items.track.album.release_date").alias("text")
    )
    parsed_date = tracks.parse_release_date(F.col("text")).alias("album_release_date")
    return raw_dates.groupBy("text").agg(parsed_date, F.count("*").alias("mentions"))


def duration_minutes(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the track duration in minutes for each stored play."""
    minutes = tracks.duration_minutes(F.col("duration_ms")).alias("duration_min")
    return read_history(spark, archive).select(*tables.PLAY_KEY, "duration_ms", minutes)


def play_time_buckets(spark: SparkSession, archive: str) -> DataFrame:
    """Truncate each stored play's timestamp to minute, hour and date buckets."""
    return (
        read_history(spark, archive)
        .select(*tables.PLAY_KEY)
        .withColumns(times.play_time_buckets("played_at_utc"))
    )


def progress_percent(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each playback response's progress as a percentage of the track duration."""
    progress_pct = tracks.progress_percent(
        F.col("progress_ms"), F.col("item.duration_ms")
    ).alias("progress_pct")
    polls = read_feed(spark, archive, feeds.PLAYBACK_POLLS)
    return polls.select("response_id", "progress_ms", "item.duration_ms", progress_pct)


def observation_time(spark: SparkSession, archive: str) -> DataFrame:
    """Derive the observation timestamp that would be stored for each playback response."""
    observed_at = times.observation_time("fetched_at").alias("observed_at_utc")
    return read_feed(spark, archive, feeds.PLAYBACK_POLLS).select(
        "response_id", "fetched_at", observed_at
    )
