"""DuckDB SQL equivalents of the queries in `runs`."""

from playledger.model.feeds import FEEDS
from playledger.model.tables import TABLES
from playledger.queries import shared_sql as sql
from playledger.queries.landed_sql import LINE_STATUS_SQL, landed_responses
from playledger.queries.shared_sql import build_statement


def _count_table_rows(**states: dict[str, str]) -> str:
    """Build SQL that returns one row per table, with a row count column for each state.

    A state maps table names to SQL relations. Tables missing from a state count as empty.
    """

    def build_count_query(table_name: str) -> str:
        counts = (
            f"(SELECT count(*) FROM {state.get(table_name, 'range(0)')}) AS {alias}"
            for alias, state in states.items()
        )
        return f"SELECT '{table_name}' AS table_name, {', '.join(counts)}"

    return " UNION ALL ".join(build_count_query(table.name) for table in TABLES)


def _with_added_genres(genres: str, *sources: str) -> str:
    """Build SQL that unions `genres` with the new genre rows for the artists in `sources`."""
    return f"(FROM {genres} UNION ALL FROM {sql.added_genres(sql.distinct_artists(*sources), genres)})"


ARCHIVED_STATE = {
    name: name
    for name in ("listening_history", "artist_genres", "top_tracks", "top_artists")
}
_PLAYER_TABLES = {
    "current_playback": "playback_now",
    "play_queue": "queue_now",
    "available_devices": "devices_now",
}
_RANKING_TABLES = {
    "top_tracks": sql.refreshed_tracks(),
    "top_artists": sql.refreshed_artists(),
    "table_refresh_log": "range(2)",
}
_PLAY_AND_GENRE_TABLES = {
    "recently_played": "recent_plays",
    "listening_history": "merged_history",
    "artist_genres": _with_added_genres(
        "artist_genres", "merged_history", "top_tracks", "top_artists"
    ),
}

AFTER_SCHEDULED_RUN = ARCHIVED_STATE | _PLAY_AND_GENRE_TABLES | _PLAYER_TABLES
AFTER_FORCED_RUN = AFTER_SCHEDULED_RUN | _RANKING_TABLES

SCHEDULED_RUN_SQL = build_statement(
    _count_table_rows(rows_before=ARCHIVED_STATE, rows_after=AFTER_SCHEDULED_RUN)
)

_AFTER_FIRST_RUN = _PLAYER_TABLES | {
    "recently_played": "recent_plays",
    "listening_history": "polled_plays",
    "artist_genres": _with_added_genres("(FROM artist_genres LIMIT 0)", "polled_plays"),
    "top_tracks": sql.refreshed_tracks("(FROM top_tracks LIMIT 0)"),
    "top_artists": sql.refreshed_artists("(FROM top_artists LIMIT 0)"),
    "table_refresh_log": "range(2)",
}
_AFTER_SECOND_RUN = _AFTER_FIRST_RUN | {
    "artist_genres": _with_added_genres(
        _AFTER_FIRST_RUN["artist_genres"],
        _AFTER_FIRST_RUN["top_tracks"],
        _AFTER_FIRST_RUN["top_artists"],
    )
}
FULL_RUN_FROM_EMPTY_SQL = build_statement(f"""
    SELECT 1 AS run_number, * FROM ({_count_table_rows(row_count=_AFTER_FIRST_RUN)})
    UNION ALL SELECT 2, * FROM ({_count_table_rows(row_count=_AFTER_SECOND_RUN)})""")

_AFTER_STOPPED_RUN = (
    ARCHIVED_STATE
    | _PLAY_AND_GENRE_TABLES
    | {"top_tracks": _RANKING_TABLES["top_tracks"], "table_refresh_log": "range(1)"}
)
_GENRES_AFTER_RESTART = {
    "artist_genres": _with_added_genres(
        _AFTER_STOPPED_RUN["artist_genres"], _AFTER_STOPPED_RUN["top_tracks"]
    )
}
_AFTER_RESUMED_RUN = (
    _AFTER_STOPPED_RUN | _RANKING_TABLES | _PLAYER_TABLES | _GENRES_AFTER_RESTART
)
RESUME_STOPPED_RUN_SQL = build_statement(
    _count_table_rows(rows_at_stop=_AFTER_STOPPED_RUN, rows_after=_AFTER_RESUMED_RUN)
)

RUN_FROM_LANDED_FILES_SQL = build_statement(
    _count_table_rows(
        rows_before=ARCHIVED_STATE,
        rows_after=_PLAY_AND_GENRE_TABLES | _RANKING_TABLES | _PLAYER_TABLES,
    ),
    lines=LINE_STATUS_SQL,
    **{
        feed.name: f"FROM ({landed_responses(feed)}) QUALIFY line_id = min(line_id) OVER (PARTITION BY response_id)"
        for feed in FEEDS
    },
)

LOAD_COUNTS_SQL = build_statement(
    f"""
    SELECT (SELECT count(*) FROM polled_plays) AS batch_plays,
           (SELECT count(*) FROM {sql.new_plays("polled_plays")}) AS new_plays,
           (SELECT count(*) FROM merged_history) AS history_plays,
           (SELECT count(*) FROM {sql.added_genres(sql.distinct_artists("merged_history", "known"))}) AS genres_added"""
)


def _rejected_rankings(
    table_name: str, incoming: str, columns: str, *id_columns: str
) -> str:
    """Build SQL that returns a rejection reason for each distinct incoming ranking row.

    All of a listener's rows get that listener's alphabetically first constraint violation, or null if there is none.
    """
    when_clauses = "".join(
        f" WHEN {column} IS NULL THEN '{column}: not_null' WHEN length({column}) > {max_length} THEN '{column}: max_length'"
        for column, max_length in [
            ("time_range", 100),
            *((column, 255) for column in id_columns),
        ]
    )
    return f"""SELECT '{table_name}', reason FROM (
        SELECT DISTINCT {columns}, min(fault) OVER (PARTITION BY listener_id) AS reason
        FROM (SELECT *, CASE {when_clauses} WHEN count(*) OVER (PARTITION BY listener_id, time_range, rank) > 1
                        THEN 'key: unique' END AS fault FROM {incoming}))"""


_INCOMING_TRACKS_SQL = (
    f"{sql.ranked_tracks(sql.latest_pages('top_track_pages'))} WHERE rank <= 500"
)
_INCOMING_ARTISTS_SQL = (
    f"{sql.ranked_artists(sql.latest_pages('top_artist_pages'))} WHERE rank <= 200"
)
REJECTED_RECORDS_SQL = build_statement(f"""
    SELECT table_name, reason, count(*) AS records FROM (
        SELECT 'listening_history' AS table_name, 'played_at_utc: not_null' AS reason
        FROM (SELECT DISTINCT response_id, position FROM polled_items WHERE played_at_utc IS NULL)
        UNION ALL SELECT 'artist_genres', CASE
            WHEN artist_id IS NULL THEN 'artist_id: not_null' WHEN length(artist_id) > 100 THEN 'artist_id: max_length'
            WHEN answered AND genre IS NULL THEN 'genre: not_null' WHEN length(genre) > 255 THEN 'genre: max_length' END
        FROM {sql.distinct_artists("merged_history", "known")} AS candidates
        LEFT JOIN (SELECT DISTINCT artist, genre, true AS answered FROM reply_genres) USING (artist)
        ANTI JOIN artist_genres USING (artist_id)
        UNION ALL {_rejected_rankings("top_tracks", _INCOMING_TRACKS_SQL, sql.TOP_TRACK_COLUMNS_SQL, "artist_id", "track_id")}
        UNION ALL {_rejected_rankings("top_artists", _INCOMING_ARTISTS_SQL, sql.TOP_ARTIST_COLUMNS_SQL, "artist_id")}
        UNION ALL SELECT 'available_devices', CASE
            WHEN list_count(names) < len(names) THEN 'device_name: not_null'
            WHEN list_max([length(name) FOR name IN names]) > 100 THEN 'device_name: max_length'
            WHEN list_unique(names) < len(names) THEN 'key: unique' END
        FROM (SELECT DISTINCT response_id, [d.name FOR d IN devices] AS names FROM device_polls))
    WHERE reason IS NOT NULL GROUP BY ALL""")

CREATE_IF_ABSENT_SQL = _count_table_rows(row_count=ARCHIVED_STATE)

REFRESH_RANKINGS_SQL = f"""
    SELECT *, TIMESTAMP '2024-04-08 23:59:00' AS refreshed_at_utc
    FROM ({_count_table_rows(row_count=_RANKING_TABLES)}) WHERE table_name IN ('top_tracks', 'top_artists')"""

REFRESH_PLAYER_STATE_SQL = build_statement(
    f"FROM ({_count_table_rows(row_count=_PLAYER_TABLES)}) WHERE table_name IN {tuple(_PLAYER_TABLES)}"
)

_FETCHED_BY_MONDAY_SQL = (
    "(FROM {} WHERE fetched_at <= TIMESTAMPTZ '2024-04-01 23:59:59+00')"
)
_RANKINGS_AFTER_MONDAY_RUN = {
    "top_tracks": sql.refreshed_tracks(
        pages=_FETCHED_BY_MONDAY_SQL.format("top_track_pages")
    ),
    "top_artists": sql.refreshed_artists(
        pages=_FETCHED_BY_MONDAY_SQL.format("top_artist_pages")
    ),
}
_FETCHED_BY_TUESDAY_SQL = (
    "(FROM {} WHERE fetched_at <= TIMESTAMPTZ '2024-04-09 00:00:00+00')"
)
_RANKINGS_AFTER_FORCED_RUN = {
    "top_tracks": sql.refreshed_tracks(
        _RANKINGS_AFTER_MONDAY_RUN["top_tracks"],
        _FETCHED_BY_TUESDAY_SQL.format("top_track_pages"),
    ),
    "top_artists": sql.refreshed_artists(
        _RANKINGS_AFTER_MONDAY_RUN["top_artists"],
        _FETCHED_BY_TUESDAY_SQL.format("top_artist_pages"),
    ),
}
WEEKLY_RANKING_REFRESH_SQL = f"""
    SELECT unnest([1, 2, 3, 4]) AS run_number, table_name, unnest([false, true, false, true]) AS refreshed,
           unnest([at_first, on_monday, on_monday, when_forced]) AS row_count,
           unnest([NULL, '2024-04-01 23:59:59', '2024-04-01 23:59:59', '2024-04-09']::TIMESTAMP[]) AS refreshed_at_utc
    FROM ({_count_table_rows(at_first=ARCHIVED_STATE, on_monday=_RANKINGS_AFTER_MONDAY_RUN, when_forced=_RANKINGS_AFTER_FORCED_RUN)})
    WHERE table_name IN ('top_tracks', 'top_artists')"""
