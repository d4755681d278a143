"""DuckDB SQL equivalents of the queries in `streams`."""

from collections.abc import Callable

from playledger.queries import loads_sql
from playledger.queries import shared_sql as sql
from playledger.queries.reports_sql import with_session_number
from playledger.queries.shared_sql import build_statement

STREAM_HISTORY_SQL = build_statement(
    f"""
    FROM history UNION ALL FROM {sql.new_plays(sql.deduplicated_plays("response_id, track_id, position"))}"""
)

# Select only the keys, because the stored artist name depends on arrival order.
STREAMED_GENRE_KEYS_SQL = build_statement(
    f"SELECT artist_id, genre FROM {sql.added_genres(sql.distinct_artists('polled_items'))}"
)

STREAM_CURRENT_PLAYBACK_SQL = loads_sql.REFRESH_CURRENT_PLAYBACK_SQL

STREAM_PLAY_QUEUE_SQL = loads_sql.REFRESH_PLAY_QUEUE_SQL

STREAM_AVAILABLE_DEVICES_SQL = loads_sql.REFRESH_AVAILABLE_DEVICES_SQL

STREAM_DEVICE_HANDOFFS_SQL = f"""
    SELECT response_id, listener_id, seen_at AS fetched_at, lag(device.id) OVER w AS from_device_id,
           device.id AS to_device_id, coalesce(item.id = lag(item.id) OVER w, false) AS same_track
    FROM (SELECT DISTINCT ON (response_id) *, {sql.to_naive_utc("fetched_at")} AS seen_at FROM playback_polls
          WHERE item IS NOT NULL AND device.id IS NOT NULL)
    WINDOW w AS (PARTITION BY listener_id ORDER BY seen_at, response_id)
    QUALIFY from_device_id <> to_device_id AND seen_at <= lag(seen_at) OVER w + INTERVAL 30 MINUTES"""

STREAM_HOURLY_LISTENING_SQL = build_statement(f"""
    SELECT date_trunc('hour', played_at_utc) AS hour_utc, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
           {sql.MINUTES_SQL} AS minutes
    FROM (SELECT listener_id, played_at_utc, max(duration_ms) AS duration_ms FROM timed_items GROUP BY ALL)
    GROUP BY ALL""")

STREAM_LISTENING_SESSIONS_SQL = build_statement(f"""
    SELECT listener_id, min(played_at_utc) AS session_start, max(played_at_utc) AS session_end, count(*) AS plays
    FROM {with_session_number("(SELECT DISTINCT listener_id, played_at_utc FROM timed_items)")}
    GROUP BY listener_id, session""")

STREAM_TRENDING_ARTISTS_SQL = build_statement("""
    SELECT window_start,
           row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist_id)::INT AS position,
           artist_id, count(*) AS plays
    FROM (SELECT DISTINCT listener_id, played_at_utc, artist_id,
                 played_at_utc::DATE - unnest(range(7))::INT AS window_start
          FROM timed_items WHERE artist_id IS NOT NULL)
    GROUP BY window_start, artist_id QUALIFY position <= 10""")


def _build_streamed_ranking_sql(
    table: str,
    pages: str,
    max_rank: int,
    flatten: Callable[[str], str],
    columns: str,
    valid_ids_sql: str,
) -> str:
    """Build SQL that selects each listener's latest complete, valid refresh, falling back to their stored rows."""
    complete_pages_sql = f"""SELECT * REPLACE (opening_id AS response_id) FROM {sql.required_pages(pages, max_rank)}
        QUALIFY bool_and(items IS NOT NULL) OVER (PARTITION BY opening_id)"""
    return f"""(WITH complete AS ({complete_pages_sql}), fresh AS (FROM {flatten("complete")} WHERE rank <= {max_rank}),
        winners AS (
            SELECT listener_id, response_id, started_at FROM complete
            WHERE slot = 0 AND response_id IN (
                SELECT response_id FROM fresh GROUP BY response_id
                HAVING count(*) = count(DISTINCT (time_range, rank)) AND count(*) = count(*) FILTER ({valid_ids_sql}))
            QUALIFY refresh = max(refresh) OVER (PARTITION BY listener_id))
        SELECT '{table}' AS table_name, {columns}, started_at FROM fresh JOIN winners USING (listener_id, response_id)
        UNION ALL SELECT '{table}', {columns}, NULL FROM {table} ANTI JOIN winners USING (listener_id))"""


_VALID_ARTIST_ID_SQL = "length(artist_id) <= 255"
_VALID_ARTIST_AND_TRACK_IDS_SQL = f"{_VALID_ARTIST_ID_SQL} AND length(track_id) <= 255"
_TRACK_RANKING_ARGS = (
    "top_tracks",
    "top_track_pages",
    500,
    sql.ranked_tracks,
    sql.TOP_TRACK_COLUMNS_SQL,
    _VALID_ARTIST_AND_TRACK_IDS_SQL,
)
_ARTIST_RANKING_ARGS = (
    "top_artists",
    "top_artist_pages",
    200,
    sql.ranked_artists,
    sql.TOP_ARTIST_COLUMNS_SQL,
    _VALID_ARTIST_ID_SQL,
)
STREAM_RANKING_REFRESH_SQL = f"""
    SELECT * EXCLUDE (started_at), started_at AS refresh_started_at
    FROM ({_build_streamed_ranking_sql(*_TRACK_RANKING_ARGS)} UNION ALL BY NAME {_build_streamed_ranking_sql(*_ARTIST_RANKING_ARGS)})"""
