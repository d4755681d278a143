"""Building the next snapshot of tables that are overwritten rather than appended to."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.model.tables import AVAILABLE_DEVICES, Table
from playledger.operators.constraints import UNIQUE_KEY_RULE, with_violation
from playledger.operators.ordering import get_latest_responses

# Number of top entries kept for each ranking.
MAX_TRACK_RANK = 500
MAX_ARTIST_RANK = 200


def upsert_refresh_log(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the log with `entries` upserted by table name."""
    combined = log.withColumn("is_new", F.lit(False)).unionByName(
        entries.withColumn("is_new", F.lit(True))
    )
    return combined.groupBy("table_name").agg(
        F.max_by("refreshed_at_utc", "is_new").alias("refreshed_at_utc")
    )


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest response for each page of each listener's rankings, even if it is empty."""
    return get_latest_responses(pages, "listener_id", "time_range", "page_offset")


def cap_rankings(rankings: DataFrame, max_rank: int) -> DataFrame:
    """Return the rows whose rank is at most `max_rank`."""
    return rankings.filter(F.col("rank") <= max_rank)


def find_listeners_with_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Return the listeners with a row that violates a table constraint, with one such constraint as `reason`."""
    violations = with_violation(rows, table).filter(F.col("fault").isNotNull())
    return violations.groupBy("listener_id").agg(F.min("fault").alias("reason"))


def device_list_violation(devices: Column) -> Column:
    """Return the first constraint a device list violates, or null if the list is valid, empty or missing."""
    names = devices["name"]
    max_length = AVAILABLE_DEVICES.max_lengths["device_name"]
    return (
        F.when(F.exists(names, lambda name: name.isNull()), "device_name: not_null")
        .when(
            F.exists(names, lambda name: F.length(name) > max_length),
            "device_name: max_length",
        )
        .when(
            F.array_size(F.array_distinct(names)) < F.array_size(names), UNIQUE_KEY_RULE
        )
    )
