"""Generate a small synthetic archive with a high rate of edge cases.

Values are drawn from small pools, so ties and key collisions are frequent. Timestamps fall on or near
significant boundaries: half hours, midnight, Mondays, month ends and a daylight saving transition.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone

from tests.builders import iso

LISTENERS = [-5, 0, 1, 2, 3, 4, 2**40]
ARTIST_IDS = [*"abcdefghijklmn", "aB", "Ab", "", "é", "～", "🎧", "i" * 101]
NAMES = [
    "Ana",
    "ana",
    " Ana",
    "Bo",
    "Cy",
    "Di",
    "",
    "é",
    "é",
    "～",
    "🎧",
    'say "hi"\n',
    "n" * 300,
]
TRACK_IDS = [*"pqrstuvw", "P", "", "～", "🎵"]
TAGS = [
    "Rock",
    "rock",
    " rock",
    "POP",
    "Jazz",
    "folk",
    "Фолк",
    "unknown",
    "Unknown",
    "",
    "🎧" * 255,
    "g" * 256,
]
DEVICE_NAMES = ["Phone", "phone", "Phone ", "TV", "Car", "", "🎧" * 100, "d" * 101]
RELEASE_DATES = [
    "1999",
    "1999-03",
    "2020-02-29",
    "1500",
    "0000",
    "",
    "1999-02-30",
    "1999-13",
    "1999-3-4",
    "1999\n",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2024-04-01",
    "2024-04-01T10:00:00",
    "2024-02-30T10:00:00Z",
    "2024-04-01T24:00:00Z",
]
TIME_RANGES = ["short_term", "medium_term", "long_term"]
BASE_TIMESTAMPS = [
    datetime(2024, *parts) for parts in [(3, 1), (3, 10, 6), (4, 1), (4, 2), (4, 6)]
]


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.last_id = 0

    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random() < null_rate else value

    def one_of(self, values, null_rate: float = 0.08):
        return self.maybe(self.choice(values), null_rate)

    def several(self, make_item, sizes, null_rate: float = 0.05):
        return self.maybe(
            [self.maybe(make_item(), null_rate) for _ in range(self.choice(sizes))]
        )

    def flag(self):
        return self.one_of([True, False])

    def time(self) -> datetime:
        jitter = timedelta(milliseconds=self.choice([0, 0, 0, 1, -1, 60_000]))
        return (
            self.choice(BASE_TIMESTAMPS)
            + timedelta(minutes=30 * self.randint(-5, 5))
            + jitter
        )

    def played_at(self, timestamp: datetime) -> str | None:
        offset_iso = (
            timestamp.replace(tzinfo=UTC)
            .astimezone(timezone(-timedelta(hours=3, minutes=30)))
            .isoformat()
        )
        variants = [
            iso(timestamp),
            iso(timestamp + timedelta(microseconds=999)),
            offset_iso,
        ]
        return self.choice(INVALID_TIMESTAMPS if self.random() < 0.08 else variants)

    def images(self):
        return self.several(lambda: {"url": self.one_of(["u1", "u2"])}, [0, 1, 2])

    def artist(self, id_null_rate: float = 0.08) -> dict:
        return {
            "id": self.one_of(ARTIST_IDS, id_null_rate),
            "name": self.one_of(NAMES),
            "images": self.images(),
        }

    def track(self) -> dict:
        release_date = self.one_of(RELEASE_DATES)
        album = {
            "id": "al",
            "name": self.one_of(NAMES),
            "release_date": release_date,
            "images": self.images(),
        }
        link = self.randrange(12)
        chained_artists = [
            {"id": f"link{link}"},
            {"id": f"link{link - 1}" if link % 6 else "a" if link else None},
        ]
        return {
            "id": self.one_of(TRACK_IDS),
            "name": self.one_of(NAMES),
            "duration_ms": self.one_of(
                [0, -7, 2, 120_000, 200_000, 3_600_000, 3_600_002], 0.2
            ),
            "track_number": self.one_of([1, 2]),
            "popularity": self.one_of([0, 10, 99], 0.4),
            "explicit": self.flag(),
            "artists": (
                chained_artists
                if self.random() < 0.1
                else self.several(self.artist, [0, 1, 1, 1, 1, 1, 2])
            ),
            "album": self.maybe(album),
        }

    def ranked_track(self) -> dict:
        valid_fields = {"id": self.choice(TRACK_IDS), "artists": [self.artist(0)]}
        return (
            self.track()
            | self.choices(
                [valid_fields, valid_fields | {"id": "t" * 256}, {}], [60, 1, 1]
            )[0]
        )

    def device(self) -> dict:
        flags = ("is_active", "is_private_session", "is_restricted", "supports_volume")
        metadata = {
            "id": self.one_of("xyz"),
            "name": self.one_of(DEVICE_NAMES),
            "type": self.one_of(["TV", "Phone"]),
        }
        return {
            **metadata,
            "volume_percent": self.one_of([0, 55, 100], 0.3),
            **{name: self.flag() for name in flags},
        }

    def poll(self) -> dict:
        time_shift = timedelta(days=self.choice([0, 0, 0, 0, 40, 80]))

        def make_item() -> dict:
            context = self.maybe({"type": self.one_of(["album", "playlist"])})
            played_at = self.played_at(self.time() + time_shift)
            return {
                "played_at": played_at,
                "context": context,
                "track": self.maybe(self.track()),
            }

        return {"items": self.several(make_item, [0, 3, 20, 50, 51])}

    def page(self, make_item) -> dict:
        offset = self.choices([0, 1, 50, 199, 499, 500], [9, 1, 4, 3, 3, 1])[0]
        time_range = self.choices([*TIME_RANGES, "r" * 101], [20, 20, 20, 1])[0]
        return {
            "time_range": time_range,
            "page_offset": offset,
            "items": self.several(make_item, [0, 1, 2, 3], 0.01),
        }

    def playback(self) -> dict:
        return {
            "item": self.maybe(self.track(), 0.25),
            "device": self.maybe(self.device()),
            "is_playing": self.flag(),
            "progress_ms": self.one_of([0, 1, 100, 300, 24_500, -300, 210_000]),
            "shuffle_state": self.flag(),
            "repeat_state": self.one_of(["off", "track"]),
        }

    def tag_reply(self) -> dict:
        tags = self.several(lambda: {"name": self.one_of(TAGS)}, [0, 1, 4, 7])
        return {"artist": self.choice(NAMES), "toptags": self.maybe({"tag": tags})}

    def responses(self, count: int, make_payload) -> list[dict]:
        rows = []
        for _ in range(count):
            self.last_id += 1
            fetched_at = self.time() + timedelta(microseconds=self.choice([0, 0, 0, 1]))
            envelope = {
                "response_id": self.last_id,
                "listener_id": self.choice(LISTENERS),
                "fetched_at": fetched_at,
            }
            rows += [envelope | make_payload()] * self.choice([1, 1, 1, 2, 3])
        return self.sample(rows, len(rows))

    def refreshes(self, count: int, depth: int, make_item) -> list[dict]:
        """Generate paginated ranking refreshes. Some have a missing, null or oversized page, or are interrupted."""
        rows = []
        for _ in range(count):
            envelope = {
                "listener_id": self.choice(LISTENERS),
                "fetched_at": self.time(),
            }
            pages = [
                (time_range, offset)
                for time_range in TIME_RANGES
                for offset in range(0, depth, 50)
            ]
            refetched_pages = self.choice([[], [], self.sample(pages, 2)])
            for time_range, offset in (
                pages[: self.choice([-1, 30, 30, 30])] + refetched_pages
            ):
                self.last_id += 1
                size = self.choices([0, 1, 51, None], [depth / 4, 10, 0.5, 0.5])[0]
                items = (
                    None
                    if size is None
                    else [make_item() for _ in range(min(size, 1))] * size
                )
                page = {
                    "response_id": self.last_id,
                    "time_range": time_range,
                    "page_offset": offset,
                    "items": items,
                }
                rows += [envelope | page] * self.choice([1, 1, 1, 2])
        return rows

    def stored_row(self, **key) -> dict:
        text_fields = {
            name: self.one_of(NAMES)
            for name in ("track_name", "artist", "album", "album_id", "album_art_url")
        }
        return {
            **self.track(),
            **text_fields,
            "listener_id": self.choice(LISTENERS[1:]),
            "artist_id": self.one_of(ARTIST_IDS),
            "track_id": self.one_of(TRACK_IDS),
            "context_type": self.one_of(["album", "playlist", ""], 0.3),
            "album_release_date": self.maybe(
                datetime(self.choice([1500, 1969, 1970, 2019]), 12, 31).date()
            ),
            **key,
        }

    def ranking(self) -> list[dict]:
        def make_row() -> dict:
            ids = {
                "artist_id": self.choice([*ARTIST_IDS, "ranked only"]),
                "track_id": self.choice(TRACK_IDS),
            }
            return self.stored_row(
                time_range=self.choice(TIME_RANGES),
                rank=self.choice([1, 2, 3, 51, 200, 500]),
                **ids,
            )

        return _deduplicate(
            [make_row() for _ in range(90)], "listener_id", "time_range", "rank"
        )

    def line(self, kind: str, response: dict) -> dict:
        """Serialize a response as a JSON line, often with deliberately injected corruption."""
        fields = response | {
            "fetched_at": self.played_at(response["fetched_at"]),
            self.choice(["edge", "Edge"]): [{}],
        }
        payload_key = list(response)[-1]
        fields |= self.choices(
            [{}, {payload_key: 7.5}, {"response_id": "7"}, {"response_id": 1}],
            [20, 1, 1, 2],
        )[0]
        json_fields = {
            name: value
            for name, value in fields.items()
            if value is not None or self.random() < 0.5
        }
        body = json.dumps(
            json_fields,
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, None, 0]),
        )
        malformed_bodies = [
            None,
            "",
            "null",
            "<html>",
            body[:-1],
            f"[{body}]",
            f"{body} x",
            body + body,
        ]
        return {
            "kind": kind if self.random() < 0.97 else "mystery",
            "body": body if self.random() < 0.85 else self.choice(malformed_bodies),
        }


def _deduplicate(rows: list[dict], *key: str) -> list[dict]:
    return list({tuple(row[name] for name in key): row for row in rows}.values())


def generate_edge_case_data(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every dataset in an archive, keyed by dataset name."""
    gen = _EdgeCaseGenerator(seed)
    feeds = {
        "play_polls": gen.responses(40, gen.poll),
        "top_track_pages": gen.responses(70, lambda: gen.page(gen.ranked_track)),
        "top_artist_pages": gen.responses(
            70, lambda: gen.page(lambda: gen.artist(0.01))
        ),
        "artist_tags": gen.responses(25, gen.tag_reply),
        "playback_polls": gen.responses(400, gen.playback),
        "queue_polls": gen.responses(
            60, lambda: {"queue": gen.several(gen.track, [0, 1, 5])}
        ),
        "device_polls": gen.responses(
            90, lambda: {"devices": gen.several(gen.device, [0, 1, 2, 3])}
        ),
    }
    lines = [
        gen.line(kind, response)
        for kind, responses in feeds.items()
        for response in responses[:50]
    ]
    genres = [
        {
            "artist_id": artist_id,
            "artist": gen.one_of(NAMES[:5]),
            "genre": gen.choice(TAGS[:-1]).lower(),
        }
        for artist_id in [*ARTIST_IDS[:-1:2], "orphan"]
        for _ in range(gen.randint(1, 5))
    ]
    plays = [gen.stored_row(played_at_utc=gen.time()) for _ in range(700)]
    return feeds | {
        "landed_lines": [
            {"line_id": line_id, **line}
            for line_id, line in enumerate(gen.sample(lines, len(lines)))
        ],
        "listening_history": _deduplicate(plays, "listener_id", "played_at_utc"),
        "artist_genres": _deduplicate(genres, "artist_id", "genre"),
        "top_tracks": gen.ranking(),
        "top_artists": gen.ranking(),
        "top_track_pages": feeds["top_track_pages"]
        + gen.refreshes(14, 500, gen.ranked_track),
        "top_artist_pages": feeds["top_artist_pages"]
        + gen.refreshes(14, 200, lambda: gen.artist(0.05)),
        "deletion_requests": [
            {"listener_id": listener_id}
            for listener_id in (*LISTENERS[:2], LISTENERS[1], None, 404)
        ],
    }
