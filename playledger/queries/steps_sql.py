"""DuckDB SQL equivalents of the queries in `steps`."""

from playledger.queries import shared_sql as sql
from playledger.queries.shared_sql import build_statement

SCAN_TABLE_SQL = f"SELECT {sql.TOP_TRACK_COLUMNS_SQL} FROM top_tracks"

CONFORM_SCHEMA_SQL = build_statement("FROM history")

FLATTEN_PLAYS_SQL = build_statement(f"SELECT {sql.PLAY_COLUMNS_SQL} FROM polled_items")

FLATTEN_TOP_TRACKS_SQL = (
    f"SELECT {sql.TOP_TRACK_COLUMNS_SQL} FROM {sql.ranked_tracks('top_track_pages')}"
)

FLATTEN_TOP_ARTISTS_SQL = (
    f"SELECT {sql.TOP_ARTIST_COLUMNS_SQL} FROM {sql.ranked_artists('top_artist_pages')}"
)

ACTIVE_PLAYBACK_SQL = f"""
    SELECT response_id, listener_id, {sql.to_naive_utc("fetched_at")} AS fetched_at, is_playing
    FROM playback_polls WHERE item IS NOT NULL"""

FLATTEN_PLAYBACK_SQL = (
    f"SELECT {sql.PLAYBACK_COLUMNS_SQL} FROM {sql.playback_rows('playback_polls')}"
)

FLATTEN_QUEUE_SQL = (
    f"SELECT {sql.QUEUE_COLUMNS_SQL} FROM {sql.queue_rows('queue_polls')}"
)

FLATTEN_DEVICES_SQL = (
    f"SELECT {sql.DEVICE_COLUMNS_SQL} FROM {sql.device_rows('device_polls')}"
)

FLATTEN_ARTIST_TAGS_SQL = f"""
    SELECT response_id, {sql.to_naive_utc("fetched_at")} AS fetched_at, artist,
           generate_subscripts(tags, 1)::INT AS position, unnest(tags) AS tag
    FROM (SELECT *, CASE WHEN len(toptags.tag) > 0 THEN [t.name FOR t IN toptags.tag[1:5]] ELSE ['unknown'] END AS tags
          FROM artist_tags)"""

RANK_FROM_PAGES_SQL = f"""
    SELECT response_id, position, page_offset, rank::BIGINT AS rank, artist_id
    FROM {sql.ranked_artists("top_artist_pages")}"""

CAP_RANKINGS_SQL = f"""
    SELECT listener_id, time_range, rank, track_id
    FROM {sql.ranked_tracks(sql.latest_pages("top_track_pages"))} WHERE rank <= 500"""

NEW_PLAYS_SQL = build_statement(f"FROM {sql.new_plays('polled_plays')}")

LATEST_PLAYS_SQL = build_statement(
    """
    FROM history QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY played_at_utc DESC) <= 50"""
)

DISTINCT_ARTISTS_SQL = "SELECT DISTINCT artist_id, artist FROM listening_history"

KNOWN_ARTISTS_SQL = build_statement("FROM known")

KNOWN_ARTIST_IDS_SQL = build_statement("SELECT DISTINCT artist_id FROM known")

LOOKUP_ARTIST_TAGS_SQL = build_statement("""
    SELECT artist_id, artist, genre FROM known JOIN reply_genres USING (artist)
    WHERE artist_id NOT IN (SELECT artist_id FROM artist_genres)""")

DEDUPE_GENRES_SQL = f"SELECT artist_id, min(artist) AS artist, genre FROM ({LOOKUP_ARTIST_TAGS_SQL}) GROUP BY ALL"

FIRST_TAGS_SQL = "SELECT response_id, artist, unnest([t.name FOR t IN toptags.tag[1:5]]) AS tag FROM artist_tags"

NORMALIZE_GENRE_SQL = """
    SELECT tag, lower(tag) AS genre, count(*) AS mentions
    FROM (SELECT unnest([t.name FOR t IN toptags.tag]) AS tag FROM artist_tags) GROUP BY ALL"""

PRIMARY_ARTIST_SQL = build_statement(
    "SELECT response_id, position, artist_id, artist FROM polled_items"
)

FIRST_IMAGE_URL_SQL = build_statement(
    "SELECT response_id, position, album_art_url FROM polled_items"
)

OPTIONAL_FIELDS_SQL = build_statement(
    "SELECT response_id, position, context_type, popularity, explicit FROM polled_items"
)

PARSE_PLAYED_AT_SQL = build_statement(
    "SELECT response_id, position, played_at, played_at_utc FROM polled_items"
)

PARSE_RELEASE_DATE_SQL = build_statement(
    """
    SELECT track.album.release_date AS text, album_release_date, count(*) AS mentions FROM polled_items GROUP BY ALL"""
)

DURATION_MINUTES_SQL = build_statement(
    "SELECT listener_id, played_at_utc, duration_ms, duration_min FROM history"
)

PLAY_TIME_BUCKETS_SQL = build_statement(
    """
    SELECT listener_id, played_at_utc, played_at_minute_utc, played_at_hour_utc, played_at_date_utc FROM history"""
)

PROGRESS_PERCENT_SQL = """
    SELECT response_id, progress_ms, item.duration_ms,
           round_even(1000 * progress_ms::HUGEINT / nullif(item.duration_ms, 0), 0) / 10 AS progress_pct
    FROM playback_polls"""

OBSERVATION_TIME_SQL = f"""
    SELECT *, date_trunc('second', fetched_at) AS observed_at_utc
    FROM (SELECT response_id, {sql.to_naive_utc("fetched_at")} AS fetched_at FROM playback_polls)"""
