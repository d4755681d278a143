"""DuckDB SQL equivalents of the queries in `database`."""

from playledger.queries.audits_sql import ARTISTS_MISSING_GENRES_SQL
from playledger.queries.shared_sql import build_statement

PUBLISH_HISTORY_TO_DATABASE_SQL = build_statement("FROM history")

READ_UNTAGGED_ARTISTS_FROM_DATABASE_SQL = ARTISTS_MISSING_GENRES_SQL
