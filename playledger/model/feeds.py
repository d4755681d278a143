"""Schemas for the seven response feeds polled from the music service and the tag service.

Every response has a `response_id`, which increases in arrival order, and `fetched_at`, the request
timestamp. Responses may be duplicated or arrive days late.
"""

from collections.abc import Mapping
from dataclasses import dataclass

IMAGES = "array<struct<url string>>"
TRACK = f"""struct<
    id string, name string, duration_ms bigint, track_number bigint, popularity bigint, explicit boolean,
    artists array<struct<id string, name string>>,
    album struct<id string, name string, release_date string, images {IMAGES}>>"""
DEVICE = """struct<
    id string, name string, type string, is_active boolean, is_private_session boolean,
    is_restricted boolean, volume_percent bigint, supports_volume boolean>"""


@dataclass(frozen=True, eq=False)
class Feed:
    """Schema of one response type: non-null request metadata in `envelope`, plus the service's `payload`."""

    name: str
    envelope: Mapping[str, str]
    payload: Mapping[str, str]

    @property
    def columns(self) -> dict[str, str]:
        return {**self.envelope, **self.payload}

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


_POLL_ENVELOPE = {
    "response_id": "bigint",
    "listener_id": "bigint",
    "fetched_at": "timestamp",
}
_PAGE_ENVELOPE = {**_POLL_ENVELOPE, "time_range": "string", "page_offset": "int"}

PLAY_POLLS = Feed(
    "play_polls",
    _POLL_ENVELOPE,
    {
        "items": f"array<struct<played_at string, context struct<type string>, track {TRACK}>>"
    },
)
TOP_TRACK_PAGES = Feed("top_track_pages", _PAGE_ENVELOPE, {"items": f"array<{TRACK}>"})
TOP_ARTIST_PAGES = Feed(
    "top_artist_pages",
    _PAGE_ENVELOPE,
    {"items": f"array<struct<id string, name string, images {IMAGES}>>"},
)
ARTIST_TAGS = Feed(
    "artist_tags",
    {"response_id": "bigint", "fetched_at": "timestamp", "artist": "string"},
    {"toptags": "struct<tag array<struct<name string>>>"},
)
PLAYBACK_POLLS = Feed(
    "playback_polls",
    _POLL_ENVELOPE,
    {
        "item": TRACK,
        "device": "struct<id string, name string, type string>",
        "is_playing": "boolean",
        "progress_ms": "bigint",
        "shuffle_state": "boolean",
        "repeat_state": "string",
    },
)
QUEUE_POLLS = Feed("queue_polls", _POLL_ENVELOPE, {"queue": f"array<{TRACK}>"})
DEVICE_POLLS = Feed("device_polls", _POLL_ENVELOPE, {"devices": f"array<{DEVICE}>"})

LISTENER_FEEDS = (
    PLAY_POLLS,
    TOP_TRACK_PAGES,
    TOP_ARTIST_PAGES,
    PLAYBACK_POLLS,
    QUEUE_POLLS,
    DEVICE_POLLS,
)
FEEDS = (*LISTENER_FEEDS, ARTIST_TAGS)
