"""Definitions of the nine stored tables and the constraints validated on every write."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Table:
    """Schema, constraints and storage layout of a table.

    The `key` columns form the primary key and, like those in `not_null`, must not be null. `max_lengths` are
    measured in code points.

    A table with a `partition_date`, which must be derivable from the key, is partitioned by date. If that is the UTC
    date of its `time` column, each file is sorted by time descending. A table that is overwritten `by_listener` is
    partitioned by listener bucket. Files are otherwise sorted by key, or after compaction by `access_order` if set.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    time: str | None = None
    partition_date: str | None = None
    by_listener: bool = False
    access_order: tuple[str, ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        return (*self.key, *self.not_null)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


PLAY_KEY = ("listener_id", "played_at_utc")
RANK_KEY = ("listener_id", "time_range", "rank")

_PLAY_COLUMNS = {
    "listener_id": "bigint",
    "played_at_utc": "timestamp",
    "track_name": "string",
    "artist": "string",
    "artist_id": "string",
    "album": "string",
    "album_id": "string",
    "album_release_date": "date",
    "album_art_url": "string",
    "track_number": "bigint",
    "context_type": "string",
    "duration_ms": "bigint",
    "popularity": "bigint",
    "explicit": "boolean",
    "track_id": "string",
    "duration_min": "double",
    "played_at_minute_utc": "timestamp",
    "played_at_hour_utc": "timestamp",
    "played_at_date_utc": "date",
}

RECENTLY_PLAYED = Table(
    "recently_played", _PLAY_COLUMNS, key=PLAY_KEY, by_listener=True
)

LISTENING_HISTORY = Table(
    "listening_history",
    _PLAY_COLUMNS,
    key=PLAY_KEY,
    time="played_at_utc",
    partition_date="played_at_date_utc",
)

ARTIST_GENRES = Table(
    "artist_genres",
    {"artist_id": "string", "artist": "string", "genre": "string"},
    key=("artist_id", "genre"),
    max_lengths={"artist_id": 100, "genre": 255},
)

TOP_TRACKS = Table(
    "top_tracks",
    {
        "listener_id": "bigint",
        "time_range": "string",
        "rank": "int",
        "track_name": "string",
        "artist": "string",
        "artist_id": "string",
        "album": "string",
        "album_release_date": "date",
        "album_art_url": "string",
        "duration_ms": "bigint",
        "duration_min": "double",
        "explicit": "boolean",
        "track_id": "string",
    },
    key=RANK_KEY,
    not_null=("artist_id", "track_id"),
    max_lengths={"time_range": 100, "artist_id": 255, "track_id": 255},
    by_listener=True,
    access_order=("time_range", "artist_id", "track_id", "listener_id", "rank"),
)

TOP_ARTISTS = Table(
    "top_artists",
    {
        "listener_id": "bigint",
        "time_range": "string",
        "rank": "int",
        "artist": "string",
        "artist_id": "string",
        "artist_image_url": "string",
    },
    key=RANK_KEY,
    not_null=("artist_id",),
    max_lengths={"time_range": 100, "artist_id": 255},
    by_listener=True,
    access_order=("time_range", "artist_id", "listener_id", "rank"),
)

CURRENT_PLAYBACK = Table(
    "current_playback",
    {
        "listener_id": "bigint",
        "observed_at_utc": "timestamp",
        "track_name": "string",
        "artist": "string",
        "track_id": "string",
        "album": "string",
        "album_art_url": "string",
        "device_id": "string",
        "device_name": "string",
        "device_type": "string",
        "is_playing": "boolean",
        "progress_ms": "bigint",
        "duration_ms": "bigint",
        "progress_pct": "double",
        "shuffle_state": "boolean",
        "repeat_state": "string",
    },
    key=("listener_id",),
    not_null=("observed_at_utc",),
    by_listener=True,
)

PLAY_QUEUE = Table(
    "play_queue",
    {
        "listener_id": "bigint",
        "queue_position": "int",
        "track_name": "string",
        "artist": "string",
        "artist_id": "string",
        "album": "string",
        "album_art_url": "string",
        "duration_ms": "bigint",
        "track_id": "string",
    },
    key=("listener_id", "queue_position"),
    by_listener=True,
)

AVAILABLE_DEVICES = Table(
    "available_devices",
    {
        "listener_id": "bigint",
        "observed_at_utc": "timestamp",
        "device_id": "string",
        "device_name": "string",
        "device_type": "string",
        "is_active": "boolean",
        "is_private_session": "boolean",
        "is_restricted": "boolean",
        "volume_percent": "bigint",
        "supports_volume": "boolean",
    },
    key=("listener_id", "device_name"),
    not_null=("observed_at_utc",),
    max_lengths={"device_name": 100},
    by_listener=True,
)

TABLE_REFRESH_LOG = Table(
    "table_refresh_log",
    {"table_name": "string", "refreshed_at_utc": "timestamp"},
    key=("table_name",),
    max_lengths={"table_name": 100},
)

TABLES = (
    RECENTLY_PLAYED,
    LISTENING_HISTORY,
    ARTIST_GENRES,
    TOP_TRACKS,
    TOP_ARTISTS,
    CURRENT_PLAYBACK,
    PLAY_QUEUE,
    AVAILABLE_DEVICES,
    TABLE_REFRESH_LOG,
)

# Listeners whose accounts were deleted. Their rows are excluded from every load.
FORGOTTEN_LISTENERS = Table(
    "forgotten_listeners", {"listener_id": "bigint"}, key=("listener_id",)
)

# Source tables for the set of known artists.
ARTIST_SOURCES = (LISTENING_HISTORY, TOP_TRACKS, TOP_ARTISTS)
