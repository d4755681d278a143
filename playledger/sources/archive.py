"""Readers for archives: folders with one Parquet dataset, `<name>.parquet`, per feed or table."""

from pyspark.sql import DataFrame, SparkSession

from playledger.model.feeds import FEEDS, Feed
from playledger.model.tables import ARTIST_GENRES, LISTENING_HISTORY, Table
from playledger.operators.constraints import DERIVED_COLUMNS, select_table_columns


def archive_path(folder: str, name: str) -> str:
    """Return the path of a feed or table in the archive."""
    return f"{folder}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's responses using its declared schema."""
    return spark.read.schema(feed.schema).parquet(archive_path(folder, feed.name))


def read_feeds(spark: SparkSession, folder: str) -> dict[Feed, DataFrame]:
    """Read the responses of all seven feeds."""
    return {feed: read_feed(spark, folder, feed) for feed in FEEDS}


def read_export(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a table's Parquet export, computing derived columns whether or not the export contains them."""
    return select_table_columns(
        spark.read.schema(table.schema).parquet(path).drop(*DERIVED_COLUMNS), table
    )


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table archived by earlier runs."""
    return read_export(spark, archive_path(folder, table.name), table)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived listening history."""
    return read_table(spark, folder, LISTENING_HISTORY)


def read_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived genre table."""
    return read_table(spark, folder, ARTIST_GENRES)


def read_archived_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read archived raw JSON lines with the schema that `landing.parse_lines` expects."""
    lines_df = spark.read.schema("line_id bigint, kind string, body string").parquet(
        archive_path(folder, "landed_lines")
    )
    return lines_df.selectExpr("'landed_lines' as source", "*")


def read_deletion_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived account deletion requests."""
    schema = "request_id bigint, listener_id bigint, requested_at timestamp"
    return spark.read.schema(schema).parquet(archive_path(folder, "deletion_requests"))
