"""Shared DuckDB SQL fragments and builders for the other `*_sql` modules.

The statements expect each archive dataset to be registered as a view of the same name, and return naive UTC timestamps.
"""

import re

TRACK_COLUMNS_SQL = r"""
    track.id AS track_id, track.name AS track_name, track.artists[1].name AS artist, track.artists[1].id AS artist_id,
    track.album.name AS album, track.album.id AS album_id, track.album.images[1].url AS album_art_url,
    CASE WHEN regexp_full_match(track.album.release_date, '\d{4}(-\d\d){0,2}') AND track.album.release_date >= '0001'
         THEN try_cast(left(track.album.release_date || '-01-01', 10) AS DATE) END AS album_release_date,
    track.track_number, track.duration_ms, track.popularity, track.explicit"""

PLAY_COLUMNS_SQL = """
    listener_id, played_at_utc, track_name, artist, artist_id, album, album_id, album_release_date, album_art_url,
    track_number, context_type, duration_ms, popularity, explicit, track_id, duration_ms / 60000 AS duration_min,
    date_trunc('minute', played_at_utc) AS played_at_minute_utc,
    date_trunc('hour', played_at_utc) AS played_at_hour_utc, played_at_utc::DATE AS played_at_date_utc"""
TOP_TRACK_COLUMNS_SQL = """
    listener_id, time_range, rank::INT AS rank, track_name, artist, artist_id, album, album_release_date,
    album_art_url, duration_ms, duration_ms / 60000 AS duration_min, explicit, track_id"""
TOP_ARTIST_COLUMNS_SQL = (
    "listener_id, time_range, rank::INT AS rank, artist, artist_id, artist_image_url"
)
PLAYBACK_COLUMNS_SQL = """
    listener_id, observed_at_utc, track_name, artist, track_id, album, album_art_url, device_id, device_name,
    device_type, is_playing, progress_ms, duration_ms, progress_pct, shuffle_state, repeat_state"""
QUEUE_COLUMNS_SQL = """
    listener_id, queue_position, track_name, artist, artist_id, album, album_art_url, duration_ms, track_id"""
DEVICE_COLUMNS_SQL = """
    listener_id, observed_at_utc, device_id, device_name, device_type, is_active, is_private_session,
    is_restricted, volume_percent, supports_volume"""

MINUTES_SQL = "coalesce(sum(duration_ms), 0) / 60000"


def to_naive_utc(timestamp: str) -> str:
    """Build SQL that converts a timezone-aware timestamp to naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_iso_timestamp(text: str) -> str:
    """Build SQL that parses an ISO-8601 string as TIMESTAMPTZ, returning null for malformed input."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)"
    is_well_formed = f"regexp_full_match({text}, '{pattern}') AND {text} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN try_cast({text} AS TIMESTAMPTZ) END"


def newest(responses: str, partition_by: str = "listener_id") -> str:
    """Build SQL that selects the latest response for each `partition_by` key."""
    return f"""(FROM {responses}
        QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY fetched_at DESC, response_id DESC) = 1)"""


def latest_pages(pages: str) -> str:
    """Build SQL that selects the latest response for each ranking page."""
    return newest(pages, "listener_id, time_range, page_offset")


def entries(responses: str, column: str, alias: str) -> str:
    """Build SQL that unnests a list column into one row per element, named `alias`, with its 1-based `position`."""
    return f"(SELECT *, unnest({column}) AS {alias}, generate_subscripts({column}, 1)::INT AS position FROM {responses})"


def ranked_tracks(pages: str) -> str:
    """Build SQL that flattens top-track pages into ranked rows."""
    return f"""(SELECT response_id, listener_id, time_range, page_offset + position AS rank, {TRACK_COLUMNS_SQL}
        FROM {entries(pages, "items", "track")})"""


def ranked_artists(pages: str) -> str:
    """Build SQL that flattens top-artist pages into ranked rows."""
    return f"""(SELECT response_id, listener_id, time_range, position, page_offset, page_offset + position AS rank,
        item.name AS artist, item.id AS artist_id, item.images[1].url AS artist_image_url
        FROM {entries(pages, "items", "item")})"""


def playback_rows(polls: str) -> str:
    """Build SQL that flattens active playback responses."""
    return f"""(SELECT response_id, listener_id, date_trunc('second', {to_naive_utc("fetched_at")}) AS observed_at_utc,
        device.id AS device_id, device.name AS device_name, device.type AS device_type, is_playing, progress_ms,
        round_even(1000 * progress_ms::HUGEINT / nullif(track.duration_ms, 0), 0) / 10 AS progress_pct,
        shuffle_state, repeat_state, {TRACK_COLUMNS_SQL}
        FROM (SELECT *, item AS track FROM {polls} WHERE item IS NOT NULL))"""


def queue_rows(polls: str) -> str:
    """Build SQL that flattens queue polls into one row per queued track."""
    return f"""(SELECT listener_id, fetched_at, position AS queue_position, {TRACK_COLUMNS_SQL}
        FROM {entries(polls, "queue", "track")})"""


def device_rows(polls: str) -> str:
    """Build SQL that flattens device polls into one row per device."""
    return f"""(SELECT response_id, listener_id, fetched_at, position,
        date_trunc('second', {to_naive_utc("fetched_at")}) AS observed_at_utc,
        device.id AS device_id, device.name AS device_name, device.type AS device_type, device.*
        FROM {entries(polls, "devices", "device")})"""


def deduplicated_plays(order_by: str) -> str:
    """Build SQL that deduplicates polled items to one history row per play, keeping the first by `order_by`."""
    return f"""(SELECT {PLAY_COLUMNS_SQL} FROM timed_items
        QUALIFY row_number() OVER (PARTITION BY listener_id, played_at_utc ORDER BY {order_by}) = 1)"""


def new_plays(plays: str) -> str:
    """Build SQL that selects the plays not yet in the archived history."""
    return (
        f"(FROM {plays} AS polled ANTI JOIN history USING (listener_id, played_at_utc))"
    )


def distinct_artists(*tables: str) -> str:
    """Build SQL that selects the distinct artist ID and name pairs across `tables`."""
    return (
        "("
        + " UNION ".join(
            f"SELECT DISTINCT artist_id, artist FROM {table}" for table in tables
        )
        + ")"
    )


def added_genres(artists: str, genres: str = "artist_genres") -> str:
    """Build SQL that selects the valid genre rows to insert for artists not yet in `genres`."""
    return f"""(SELECT artist_id, min(artist) AS artist, genre
        FROM {artists} AS candidates JOIN reply_genres USING (artist)
        WHERE length(artist_id) <= 100 AND length(genre) <= 255 AND artist_id NOT IN (SELECT artist_id FROM {genres})
        GROUP BY artist_id, genre)"""


def _refreshed_ranking(
    existing: str, incoming: str, columns: str, extra_constraint: str
) -> str:
    return f"""(WITH fresh AS ({incoming}), accepted AS (
            SELECT listener_id FROM fresh GROUP BY listener_id
            HAVING count(*) = count(DISTINCT (time_range, rank))
               AND count(*) = count(*) FILTER (length(time_range) <= 100 AND length(artist_id) <= 255 AND {extra_constraint}))
        SELECT {columns} FROM {existing} WHERE listener_id NOT IN (FROM accepted)
        UNION ALL SELECT {columns} FROM fresh WHERE listener_id IN (FROM accepted))"""


def refreshed_tracks(
    existing: str = "top_tracks", pages: str = "top_track_pages"
) -> str:
    """Build SQL that returns the top tracks table after a refresh from `pages`."""
    incoming = f"FROM {ranked_tracks(latest_pages(pages))} WHERE rank <= 500"
    return _refreshed_ranking(
        existing, incoming, TOP_TRACK_COLUMNS_SQL, "length(track_id) <= 255"
    )


def refreshed_artists(
    existing: str = "top_artists", pages: str = "top_artist_pages"
) -> str:
    """Build SQL that returns the top artists table after a refresh from `pages`."""
    incoming = f"FROM {ranked_artists(latest_pages(pages))} WHERE rank <= 200"
    return _refreshed_ranking(existing, incoming, TOP_ARTIST_COLUMNS_SQL, "true")


def required_pages(pages: str, max_rank: int) -> str:
    """Build SQL that lists the pages each refresh requires, left-joined to their latest responses.

    The `slot` column gives the page order within a refresh.
    """
    return f"""(WITH numbered AS (
            SELECT *, count_if(time_range = 'short_term' AND page_offset = 0)
                          OVER (PARTITION BY listener_id ORDER BY fetched_at, response_id) AS refresh
            FROM (SELECT DISTINCT ON (response_id) * FROM {pages})),
        wanted AS (
            SELECT listener_id, refresh, response_id AS opening_id, {to_naive_utc("fetched_at")} AS started_at, slot,
                   ['short_term', 'medium_term', 'long_term'][slot // {max_rank} + 1] AS time_range,
                   (slot % {max_rank})::INT AS page_offset
            FROM (SELECT *, unnest(range(0, 3 * {max_rank}, 50)) AS slot FROM numbered
                  WHERE time_range = 'short_term' AND page_offset = 0))
        FROM wanted LEFT JOIN {newest("numbered", "listener_id, refresh, time_range, page_offset")} AS found
        USING (listener_id, refresh, time_range, page_offset))"""


_USABLE_DEVICE_POLLS_SQL = """(FROM device_polls WHERE len(devices) > 0
    AND len(list_distinct([d.name FOR d IN devices IF length(d.name) <= 100])) = len(devices))"""

_VIEWS = {
    "history": f"""SELECT {PLAY_COLUMNS_SQL}
        FROM (SELECT * REPLACE ({to_naive_utc("played_at_utc")} AS played_at_utc) FROM listening_history)""",
    "steps": """SELECT *, epoch_ms(lead(played_at_utc) OVER w) - epoch_ms(played_at_utc) AS gap_ms,
            lead(track_id) OVER w AS next_track_id, lead(artist_id) OVER w AS next_artist_id
        FROM history WINDOW w AS (PARTITION BY listener_id ORDER BY played_at_utc)""",
    "polled_items": f"""SELECT * EXCLUDE (items, item), item.played_at, item.context.type AS context_type,
            date_trunc('millisecond', {to_naive_utc(parse_iso_timestamp("item.played_at"))}) AS played_at_utc, {TRACK_COLUMNS_SQL}
        FROM (SELECT *, item.track AS track FROM {entries("play_polls", "items", "item")})""",
    "timed_items": "FROM polled_items WHERE played_at_utc IS NOT NULL",
    "polled_plays": f"FROM {deduplicated_plays('fetched_at, track_id, response_id, position')}",
    "recent_plays": """FROM polled_plays
        QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY played_at_utc DESC) <= 50""",
    "merged_history": f"FROM history UNION ALL FROM {new_plays('polled_plays')}",
    "known": f"FROM {distinct_artists('listening_history', 'top_tracks', 'top_artists')}",
    "real_genres": "SELECT artist_id, genre FROM artist_genres WHERE genre <> 'unknown'",
    "reply_genres": f"""SELECT artist, len(toptags.tag) > 0 AS has_tags,
            unnest(if(len(toptags.tag) > 0, [lower(t.name) FOR t IN toptags.tag[1:5]], ['unknown'])) AS genre
        FROM {newest("artist_tags", "artist")}""",
    "playback_now": f"FROM {playback_rows(newest('playback_polls'))}",
    "queue_now": f"FROM {queue_rows(newest('queue_polls'))}",
    "devices_now": f"FROM {device_rows(newest(_USABLE_DEVICE_POLLS_SQL))}",
}


def build_statement(query: str, **inputs: str) -> str:
    """Prefix `query` with CTEs for the shared views it depends on and for `inputs`, which override datasets."""
    required_views = {}
    for name, view_sql in reversed(_VIEWS.items()):
        if any(
            re.search(rf"\b{name}\b", sql) for sql in (query, *required_views.values())
        ):
            required_views[name] = view_sql
    ctes = [
        f"{name} AS ({view_sql})"
        for name, view_sql in [*inputs.items(), *reversed(required_views.items())]
    ]
    return f"WITH {', '.join(ctes)} FROM ({query})" if ctes else query
