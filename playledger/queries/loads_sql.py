"""DuckDB SQL equivalents of the queries in `loads`."""

from playledger.queries import shared_sql as sql
from playledger.queries.shared_sql import build_statement

REFRESH_RECENT_PLAYS_SQL = build_statement("FROM recent_plays")

INGEST_HISTORY_SQL = build_statement("FROM merged_history")

INGEST_HISTORY_WITH_INDEX_SQL = build_statement(f"FROM {sql.new_plays('polled_plays')}")

REPLAY_HISTORY_SQL = build_statement("""
    SELECT listener_id, count(r.listener_id) AS replayed, count(*) - count(h.listener_id) AS inserted,
           count(*) AS history_rows, max(played_at_utc) AS last_played_at
    FROM history h FULL JOIN recent_plays r USING (listener_id, played_at_utc)
    GROUP BY ALL""")

APPEND_ROWS_SQL = build_statement(
    "SELECT played_at_date_utc, count(*) AS plays FROM merged_history GROUP BY ALL"
)

ENRICH_GENRES_SQL = build_statement(
    f"""
    SELECT *, false AS is_new FROM artist_genres UNION ALL SELECT *, true FROM {sql.added_genres("known")}"""
)

CLUSTER_TABLE_SQL = "SELECT * FROM artist_genres"

REFRESH_TOP_TRACKS_SQL = f"SELECT * FROM {sql.refreshed_tracks()}"

REFRESH_TOP_ARTISTS_SQL = f"SELECT * FROM {sql.refreshed_artists()}"

UPSERT_REFRESH_LOG_SQL = f"""
    SELECT table_name, date_trunc('second', {sql.to_naive_utc("max(fetched_at)")}) AS refreshed_at_utc
    FROM (SELECT 'top_tracks' AS table_name, fetched_at FROM top_track_pages
          UNION ALL SELECT 'top_artists', fetched_at FROM top_artist_pages)
    GROUP BY table_name"""

REFRESH_CURRENT_PLAYBACK_SQL = build_statement(
    f"SELECT {sql.PLAYBACK_COLUMNS_SQL} FROM playback_now"
)

REFRESH_PLAY_QUEUE_SQL = build_statement(
    f"SELECT {sql.QUEUE_COLUMNS_SQL} FROM queue_now"
)

REFRESH_AVAILABLE_DEVICES_SQL = build_statement(
    f"SELECT {sql.DEVICE_COLUMNS_SQL} FROM devices_now"
)

REPLACE_SNAPSHOT_SQL = build_statement(
    f"""
    WITH last_run AS (
        FROM timed_items
        QUALIFY rank() OVER (
            PARTITION BY listener_id ORDER BY fetched_at >= TIMESTAMPTZ '2024-04-05 00:00:00+00' DESC) = 1
    ), plays AS (
        SELECT {sql.PLAY_COLUMNS_SQL} FROM last_run
        QUALIFY row_number() OVER (
            PARTITION BY listener_id, played_at_utc ORDER BY fetched_at, track_id, response_id, position) = 1
    )
    FROM plays QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY played_at_utc DESC) <= 50"""
)

CLEAR_SNAPSHOT_IF_EMPTY_SQL = REFRESH_PLAY_QUEUE_SQL

KEEP_SNAPSHOT_IF_EMPTY_SQL = REFRESH_AVAILABLE_DEVICES_SQL
