"""Small, incrementally maintained summary tables that let a run avoid scanning the full history."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.model.tables import LISTENING_HISTORY, PLAY_KEY, Table
from playledger.operators.artists import ARTIST_COLUMNS, known_artists
from playledger.operators.ordering import top_n_per_group
from playledger.operators.plays import PLAYS_PER_POLL, get_latest_plays
from playledger.sources.store import Store

# Artist id and name are both nullable, so the key is the pair serialized as JSON.
PLAYED_ARTISTS = Table(
    "played_artists",
    {"pair": "string", "artist_id": "string", "artist": "string"},
    key=("pair",),
)

HISTORY_INDEX = Table(
    "listening_history_index",
    {"listener_id": "bigint", "played_at_utc": "timestamp", "position": "int"},
    key=PLAY_KEY,
)


def _update_summary_incrementally(
    store: Store, summary: Table, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Apply `merge_fn(summary, plays)` to history files written since the last update and return the summary.

    Compaction rewrites old plays, so `merge_fn` must be idempotent: reprocessing a play must not change the summary.
    """
    processed_version = store.version(summary).absorbed
    latest_version = store.version(LISTENING_HISTORY).number
    if latest_version > processed_version or not store.exists(summary):
        plays = store.read(LISTENING_HISTORY, since=processed_version)
        store.replace(
            summary, merge_fn(store.read(summary), plays), absorbed=latest_version
        )
    return store.read(summary)


def played_artists(store: Store) -> DataFrame:
    """Return the distinct (artist id, name) pairs in the history."""

    def merge_artists(artists: DataFrame, plays: DataFrame) -> DataFrame:
        return known_artists(artists, plays).withColumn(
            "pair", F.to_json(F.array(*ARTIST_COLUMNS))
        )

    return _update_summary_incrementally(store, PLAYED_ARTISTS, merge_artists)


def get_history_index(store: Store) -> DataFrame:
    """Return the keys of each listener's latest `PLAYS_PER_POLL` stored plays, ranked newest first by `position`.

    The first call scans the full history. Subsequent loads use the index and update it incrementally.
    """

    def merge_play_keys(index: DataFrame, plays: DataFrame) -> DataFrame:
        keys = (
            index.select(*PLAY_KEY)
            .unionByName(get_latest_plays(plays.select(*PLAY_KEY)))
            .distinct()
        )
        return top_n_per_group(
            keys, ["listener_id"], [F.desc("played_at_utc")], PLAYS_PER_POLL
        )

    return _update_summary_incrementally(store, HISTORY_INDEX, merge_play_keys)
