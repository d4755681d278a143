"""Test data builders for API responses and table rows. Omitted fields default to null."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger.model.feeds import FEEDS, Feed
from playledger.model.tables import LISTENING_HISTORY, Table
from playledger.operators.constraints import DERIVED_COLUMNS, select_table_columns
from playledger.queries.workspace import ARCHIVED_TABLES

BASE_TIME = datetime(2024, 4, 1)
LINES_SCHEMA = "line_id bigint, kind string, body string"
REQUESTS_SCHEMA = "request_id bigint, listener_id bigint, requested_at timestamp"


def make_timestamp(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a naive UTC timestamp offset from `BASE_TIME` (a Monday at 00:00)."""
    return BASE_TIME + timedelta(minutes=minutes, **timedelta_kwargs)


def iso(moment: datetime) -> str:
    return moment.replace(tzinfo=UTC).isoformat().replace("+00:00", "Z")


def track(track_id: str | None, *artist_ids: str | None, **fields) -> dict:
    """Build a track payload, using the uppercased IDs as the track and artist names."""
    artists = [
        {"id": artist_id, "name": artist_id and artist_id.upper()}
        for artist_id in artist_ids
    ]
    return {
        "id": track_id,
        "name": track_id and track_id.upper(),
        "artists": artists,
        **fields,
    }


def item(played_at: datetime | str | None, *track_args: str | None, **fields) -> dict:
    played_at_str = iso(played_at) if isinstance(played_at, datetime) else played_at
    return {
        "played_at": played_at_str,
        "track": track(*(track_args or ["t"]), **fields),
    }


def make_response(
    response_id: int,
    listener_id: int = 1,
    fetched_at: datetime | None = None,
    **payload,
) -> dict:
    """Build a response. By default, `fetched_at` increases with `response_id` (arrival order)."""
    fetched_at = fetched_at or make_timestamp(response_id)
    return {
        "response_id": response_id,
        "listener_id": listener_id,
        "fetched_at": fetched_at,
        **payload,
    }


def make_tags_response(
    response_id: int, artist: str, *tags: str | None, **fields
) -> dict:
    return make_response(
        response_id,
        artist=artist,
        **{"toptags": {"tag": [{"name": tag} for tag in tags]}, **fields},
    )


def _make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(
    spark: SparkSession, schema: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
    return spark.createDataFrame(_make_arrow_table(schema, records))


def make_feed_df(spark: SparkSession, feed: Feed, *responses: dict) -> DataFrame:
    return make_df(spark, feed.schema, list(responses))


def make_table_df(
    spark: SparkSession, table: Table, rows: list[dict] | list[tuple]
) -> DataFrame:
    return select_table_columns(
        make_df(spark, table.schema, rows).drop(*DERIVED_COLUMNS), table
    )


def make_play(listener_id: int, played_at: datetime, **columns) -> dict:
    return {"listener_id": listener_id, "played_at_utc": played_at, **columns}


def make_history_df(spark: SparkSession, plays: list[dict]) -> DataFrame:
    return make_table_df(spark, LISTENING_HISTORY, plays)


def write_archive(archive_dir: Path, data: dict[str, list[dict]]) -> str:
    """Write every archive dataset as Parquet. Datasets missing from `data` are written empty."""
    schemas = {source.name: source.schema for source in (*FEEDS, *ARCHIVED_TABLES)}
    schemas |= {"landed_lines": LINES_SCHEMA, "deletion_requests": REQUESTS_SCHEMA}
    for name, schema in schemas.items():
        arrow_table = _make_arrow_table(schema, data.get(name, []))
        stored_columns = [
            column
            for column in arrow_table.column_names
            if column not in DERIVED_COLUMNS
        ]
        pq.write_table(
            arrow_table.select(stored_columns), archive_dir / f"{name}.parquet"
        )
    return str(archive_dir)
