"""DuckDB SQL equivalents of the queries in `upkeep`."""

from playledger.model.tables import TABLES, Table
from playledger.queries import shared_sql as sql
from playledger.queries.runs_sql import (
    AFTER_FORCED_RUN,
    AFTER_SCHEDULED_RUN,
    ARCHIVED_STATE,
)
from playledger.queries.shared_sql import build_statement


def _build_overview_sql(phase: str, table: Table, relation: str | None) -> str:
    def count_distinct_sql(column: str) -> str:
        return (
            "NULL::BIGINT"
            if column not in table.columns
            else f"count(DISTINCT {column if relation else 'NULL'})"
        )

    timestamp_exprs = {
        "played_at_utc": sql.to_naive_utc("played_at_utc"),
        "observed_at_utc": "observed_at_utc",
        "refreshed_at_utc": "TIMESTAMP '2024-04-09'",
    }
    timestamp_sql = next(
        (
            expr
            for column, expr in timestamp_exprs.items()
            if relation and column in table.columns
        ),
        "NULL::TIMESTAMP",
    )
    return f"""SELECT '{phase}' AS phase, '{table.name}' AS table_name, count(*) AS row_count,
        {count_distinct_sql("listener_id")} AS listeners, {count_distinct_sql("artist_id")} AS artists, max({timestamp_sql}) AS latest_at
        FROM {relation or "range(0)"}"""


QUERY_TABLES_BY_NAME_SQL = build_statement(
    " UNION ALL ".join(
        _build_overview_sql(phase, table, state.get(table.name))
        for phase, state in [("before", ARCHIVED_STATE), ("after", AFTER_FORCED_RUN)]
        for table in TABLES
    )
)

# File numbers are omitted because file boundaries depend on the writer.
RANKING_POSITIONS_SQL = """
    SELECT table_name,
           row_number() OVER (PARTITION BY table_name ORDER BY time_range, artist_id, track_id, listener_id, rank)
               AS position,
           time_range, artist_id, track_id, listener_id, rank, track_name, artist, duration_ms,
           duration_ms / 60000 AS duration_min, explicit, artist_image_url
    FROM (SELECT 'top_tracks' AS table_name, * FROM top_tracks
          UNION ALL BY NAME SELECT 'top_artists' AS table_name, * FROM top_artists)"""

_OWNERS_SQL = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, listener_id FROM {AFTER_SCHEDULED_RUN[table.name]}"
    for table in TABLES
    if "listener_id" in table.columns
)
FORGET_LISTENERS_SQL = build_statement(
    f"""
    SELECT table_name, listener_id, count(*) AS rows_before,
           if(listener_id IN (SELECT listener_id FROM deletion_requests), 0, count(*)) AS rows_after
    FROM ({_OWNERS_SQL}) GROUP BY table_name, listener_id
    UNION ALL SELECT 'artist_genres', NULL, count(*), count(*) FROM {AFTER_SCHEDULED_RUN["artist_genres"]}"""
)
