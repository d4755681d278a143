"""DuckDB SQL equivalents of the queries in `landed`."""

import re

from playledger.model.feeds import FEEDS, PLAY_POLLS, Feed
from playledger.queries import shared_sql as sql
from playledger.queries.shared_sql import build_statement

_OBJECT_LINES_SQL = """
    SELECT line_id, kind, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
    FROM landed_lines"""

# Expected JSON type of each declared non-string field, keyed by path with array indexes removed.
_TRACK_TYPES = {
    "": "OBJECT",
    ".duration_ms": "BIGINT",
    ".track_number": "BIGINT",
    ".popularity": "BIGINT",
    ".explicit": "BOOLEAN",
    ".artists": "ARRAY",
    ".artists[]": "OBJECT",
    ".album": "OBJECT",
    ".album.images": "ARRAY",
    ".album.images[]": "OBJECT",
}


def _track_types_at(prefix: str) -> dict[str, str]:
    return {prefix + field: json_type for field, json_type in _TRACK_TYPES.items()}


_PAYLOAD_TYPES = {
    "play_polls": {
        "items": "ARRAY",
        "items[]": "OBJECT",
        "items[].context": "OBJECT",
        **_track_types_at("items[].track"),
    },
    "top_track_pages": {"items": "ARRAY", **_track_types_at("items[]")},
    "top_artist_pages": {
        "items": "ARRAY",
        "items[]": "OBJECT",
        "items[].images": "ARRAY",
        "items[].images[]": "OBJECT",
    },
    "artist_tags": {
        "toptags": "OBJECT",
        "toptags.tag": "ARRAY",
        "toptags.tag[]": "OBJECT",
    },
    "playback_polls": {
        **_track_types_at("item"),
        "device": "OBJECT",
        "is_playing": "BOOLEAN",
        "progress_ms": "BIGINT",
        "shuffle_state": "BOOLEAN",
    },
    "queue_polls": {"queue": "ARRAY", **_track_types_at("queue[]")},
    "device_polls": {
        "devices": "ARRAY",
        "devices[]": "OBJECT",
        "devices[].is_active": "BOOLEAN",
        "devices[].is_private_session": "BOOLEAN",
        "devices[].is_restricted": "BOOLEAN",
        "devices[].volume_percent": "BIGINT",
        "devices[].supports_volume": "BOOLEAN",
    },
}


def _declared_types(feed: Feed) -> dict[str, str]:
    integer_fields = {
        name: "BIGINT"
        for name, data_type in feed.envelope.items()
        if data_type in ("int", "bigint")
    }
    return {**integer_fields, **_PAYLOAD_TYPES[feed.name]}


_DECLARED_TYPES_SQL = ", ".join(
    f"('{feed.name}', '$.{path}', '{json_type}')"
    for feed in FEEDS
    for path, json_type in _declared_types(feed).items()
)
_DECLARED_FIELDS_SQL = ", ".join(
    f"('{feed.name}', {list(feed.envelope)}, {list(feed.columns)})" for feed in FEEDS
)

LINE_STATUS_SQL = rf"""
    WITH objects AS MATERIALIZED ({_OBJECT_LINES_SQL}), mistyped AS (
        SELECT line_id
        FROM (SELECT line_id, kind, regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g') AS path, node.type AS sent
              FROM objects, json_tree(body) node)
        JOIN (VALUES {_DECLARED_TYPES_SQL}) declared(kind, path, json_type) USING (kind, path)
        WHERE sent NOT IN ('NULL', json_type, 'U' || json_type))
    SELECT line_id, kind, body, CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN line_id NOT IN (FROM mistyped) AND {sql.parse_iso_timestamp("(body ->> 'fetched_at')")} IS NOT NULL
             AND list_bool_and([(body ->> field) IS NOT NULL FOR field IN envelope]) THEN 'ok'
        ELSE 'invalid' END AS status
    FROM objects LEFT JOIN (VALUES {_DECLARED_FIELDS_SQL}) declared(kind, envelope, fields) USING (kind)"""


def landed_responses(feed: Feed) -> str:
    """Build SQL that selects a feed's typed responses from `lines`, each with its `line_id`."""
    fields = feed.schema.replace("timestamp", "TIMESTAMPTZ")
    while "<" in fields:
        fields = re.sub(
            r"array<([^<>]*)>",
            r"\1[]",
            re.sub(r"struct<([^<>]*)>", r"STRUCT(\1)", fields),
        )
    struct_expr = f"json_transform(body, '\"STRUCT({' '.join(fields.split())})\"')"
    return f"SELECT line_id, unnest({struct_expr}) FROM lines WHERE kind = '{feed.name}' AND status = 'ok'"


READ_LANDED_RESPONSES_SQL = build_statement(
    f"""
    WITH sound AS (SELECT * REPLACE (CASE WHEN status = 'ok' THEN body END AS body) FROM lines), listed AS (
        SELECT *, CASE kind
            WHEN 'artist_tags' THEN body -> '$.toptags.tag'
            WHEN 'queue_polls' THEN body -> '$.queue'
            WHEN 'device_polls' THEN body -> '$.devices'
            WHEN 'playback_polls' THEN if(json_type(body, '$.item') = 'OBJECT', json_array(body -> '$.item'), NULL)
            ELSE body -> '$.items' END AS list
        FROM sound)
    SELECT line_id, kind, status, (body ->> 'response_id')::BIGINT AS response_id,
           CASE WHEN kind <> 'artist_tags' THEN (body ->> 'listener_id')::BIGINT END AS listener_id,
           {sql.to_naive_utc("(body ->> 'fetched_at')::TIMESTAMPTZ")} AS fetched_at,
           CASE WHEN status = 'ok' THEN coalesce(json_array_length(list), 0)::INT END AS entries,
           list ->> CASE WHEN kind = 'play_polls' THEN '$[0].track.name' ELSE '$[0].name' END AS first_name
    FROM listed""",
    lines=LINE_STATUS_SQL,
)

READ_PAYLOADS_SQL = (
    f"SELECT kind, status, count(*) AS lines FROM ({LINE_STATUS_SQL}) GROUP BY ALL"
)

INGEST_LANDED_PLAYS_SQL = build_statement(
    f"FROM {sql.new_plays(sql.deduplicated_plays('fetched_at, track_id, line_id, position'))}",
    lines=LINE_STATUS_SQL,
    play_polls=landed_responses(PLAY_POLLS),
)

LANDED_FIELD_DRIFT_SQL = f"""
    WITH counted AS (
        SELECT *, count(*) OVER (PARTITION BY kind) AS total FROM ({_OBJECT_LINES_SQL}) WHERE body IS NOT NULL)
    SELECT kind, field, count(*) AS lines, count(*) / any_value(total) AS share, min(line_id) AS first_line_id,
           coalesce(bool_or(field IN fields), false) AS declared
    FROM (SELECT kind, line_id, total, unnest(list_distinct(json_keys(body))) AS field FROM counted)
    LEFT JOIN (VALUES {_DECLARED_FIELDS_SQL}) known_kinds(kind, envelope, fields) USING (kind)
    GROUP BY kind, field"""
