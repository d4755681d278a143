"""Ingestion jobs and reports for raw JSON lines in the landing zone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.analytics import quality
from playledger.functions.tracks import list_length
from playledger.model import feeds
from playledger.model.tables import LISTENING_HISTORY
from playledger.operators.joins import union_all
from playledger.plans.history import ingest_history
from playledger.plans.landed import (
    MALFORMED_LINES,
    RESPONSE_TABLES,
    landed_responses,
    load_landed_lines,
)
from playledger.queries.workspace import create_empty_store, create_store_from_archive
from playledger.scratch import new_folder
from playledger.sources.archive import read_archived_lines
from playledger.sources.landing import (
    LINE_KEY,
    OK,
    write_landing_lines,
    parse_lines,
    read_lines,
)


def _extract_entry_names(feed: feeds.Feed) -> Column:
    """Return an array column of the entry names in each of the feed's responses."""
    name_exprs = {
        feeds.PLAY_POLLS: "items.track.name",
        feeds.TOP_TRACK_PAGES: "items.name",
        feeds.TOP_ARTIST_PAGES: "items.name",
        feeds.ARTIST_TAGS: "toptags.tag.name",
        feeds.PLAYBACK_POLLS: "if(item is null, null, array(item.name))",
        feeds.QUEUE_POLLS: "queue.name",
        feeds.DEVICE_POLLS: "devices.name",
    }
    return F.expr(name_exprs[feed])


def read_landed_responses(spark: SparkSession, archive: str) -> DataFrame:
    """Route raw lines to typed tables or quarantine, then read those back to report each line's outcome."""
    store = create_empty_store(spark)
    load_landed_lines(read_archived_lines(spark, archive), store)
    outcomes = [store.read(MALFORMED_LINES).select("line_id", "kind", "status")]
    for feed, table in RESPONSE_TABLES.items():
        entry_names = _extract_entry_names(feed)
        summary_columns = {
            "entries": list_length(entry_names),
            "first_name": F.get(entry_names, 0),
        }
        responses = store.read(table).withColumns(
            {"kind": F.lit(feed.name), "status": F.lit(OK), **summary_columns}
        )
        outcomes.append(responses.drop(*feed.payload))
    return union_all(outcomes).select(
        "line_id",
        "kind",
        "status",
        "response_id",
        "listener_id",
        "fetched_at",
        "entries",
        "first_name",
    )


def read_payloads(spark: SparkSession, archive: str) -> DataFrame:
    """Write raw lines to JSON files, parse them with the declared schemas, and count them by kind and status."""
    landing_dir = new_folder(spark, "landing")
    write_landing_lines(read_archived_lines(spark, archive), landing_dir)
    return (
        parse_lines(read_lines(spark, landing_dir))
        .groupBy("kind", "status")
        .agg(F.count("*").alias("lines"))
    )


def ingest_landed_plays(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest raw play polls into the history and return the appended plays."""
    store = create_store_from_archive(spark, archive, LISTENING_HISTORY)
    base_version = store.version(LISTENING_HISTORY).number
    lines = read_archived_lines(spark, archive).filter(
        F.col("kind") == feeds.PLAY_POLLS.name
    )
    with landed_responses(lines, store) as responses_by_feed:
        ingest_history(responses_by_feed[feeds.PLAY_POLLS], store, arrival=LINE_KEY)
    return store.read_appended(LISTENING_HISTORY, base_version)


def landed_field_drift(spark: SparkSession, archive: str) -> DataFrame:
    """Report schema drift: the top-level fields observed per line kind and whether each is declared."""
    return quality.landing_schema_drift(read_archived_lines(spark, archive))
