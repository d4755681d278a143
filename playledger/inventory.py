"""Registry of every table a store can contain, for jobs that operate on all of them."""

from playledger.model.tables import TABLES
from playledger.plans.landed import MALFORMED_LINES, RESPONSE_TABLES
from playledger.plans.quarantine import rejects_of
from playledger.plans.summaries import HISTORY_INDEX, PLAYED_ARTISTS
from playledger.streaming import history, hourly, player, rankings, sessions, trending

_SUMMARY_TABLES = (PLAYED_ARTISTS, HISTORY_INDEX)
_QUARANTINE_TABLES = (MALFORMED_LINES, *map(rejects_of, TABLES))
_STREAM_RESULT_TABLES = (
    hourly.HOURLY_TOTALS,
    sessions.SESSIONS,
    trending.WINDOW_COUNTS,
    player.DEVICE_HANDOFFS,
)
_STREAM_LEDGER_TABLES = (
    hourly.COUNTED_PLAYS,
    sessions.SESSION_PLAYS,
    trending.ARTIST_PLAYS,
    player.DEVICE_SIGHTINGS,
)
_STREAM_STATE_TABLES = (
    history.PREVIOUSLY_TAGGED_ARTISTS,
    *(table for state in rankings.RANKING_STATE_TABLES.values() for table in state),
)

ALL_TABLES = (
    *TABLES,
    *_SUMMARY_TABLES,
    *RESPONSE_TABLES.values(),
    *_QUARANTINE_TABLES,
    *_STREAM_RESULT_TABLES,
    *_STREAM_LEDGER_TABLES,
    *_STREAM_STATE_TABLES,
)
