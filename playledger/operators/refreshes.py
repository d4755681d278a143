"""Grouping ranking pages into refreshes and checking each refresh for completeness.

A refresh requests every page of every time range, starting with the first page of the first range. It lasts
until the listener's next such page, and is identified by `opening`: its first page's `fetched_at` and `response_id`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.times import utc_date
from playledger.operators.joins import join_summary
from playledger.operators.ordering import get_latest_responses, with_running_aggregate
from playledger.scratch import materialize

TIME_RANGES = ("short_term", "medium_term", "long_term")
PAGE_SIZE = 50
REFRESH_KEY = ["listener_id", "opening"]
_ARRIVAL_ORDER = ["fetched_at", "response_id"]


def with_page_slot(pages: DataFrame, max_rank: int) -> DataFrame:
    """Keep the pages needed for a ranking up to `max_rank`, and add `slot`, their zero-based index in request order."""
    range_index = F.array_position(F.lit(list(TIME_RANGES)), F.col("time_range")) - 1
    offset = F.col("page_offset")
    is_required = (range_index >= 0) & offset.isin(*range(0, max_rank, PAGE_SIZE))
    return pages.filter(is_required).withColumn(
        "slot", ((range_index * max_rank + offset) / PAGE_SIZE).cast("int")
    )


def get_latest_page_per_slot(pages: DataFrame) -> DataFrame:
    """Return the latest page per refresh and slot, with the refresh's `opening`. Input pages must be distinct."""
    marked = pages.withColumn(
        "opens", F.when(F.col("slot") == 0, F.struct(*_ARRIVAL_ORDER))
    )
    filled = with_running_aggregate(
        marked,
        "opened",
        F.max,
        "opens",
        ["listener_id"],
        utc_date("fetched_at"),
        _ARRIVAL_ORDER,
    )
    refresh_pages = filled.withColumn("opening", F.coalesce("opens", "opened")).filter(
        "opening is not null"
    )
    return get_latest_responses(
        refresh_pages.drop("opens", "opened"), *REFRESH_KEY, "slot"
    )


def refreshes(
    latest_pages: DataFrame, max_rank: int, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per refresh, with its `missing` slots (those with no `answered` page) and any `extra_aggs`."""
    expected_slots = F.sequence(
        F.lit(0), F.lit(len(TIME_RANGES) * max_rank // PAGE_SIZE - 1)
    )
    missing_slots = F.array_except(
        expected_slots, F.collect_list(F.when(F.col("answered"), F.col("slot")))
    )
    return latest_pages.groupBy(*REFRESH_KEY).agg(
        missing_slots.alias("missing"), *extra_aggs
    )


def find_incomplete_refreshes(pages: DataFrame, max_rank: int) -> DataFrame:
    """Return each incomplete refresh, its first missing page, and whether a later refresh completed (`made_good`)."""
    has_items = F.col("items.id").isNotNull().alias("answered")
    page_slots = (
        with_page_slot(pages, max_rank)
        .select("listener_id", *_ARRIVAL_ORDER, "slot", has_items)
        .distinct()
    )
    status = materialize(refreshes(get_latest_page_per_slot(page_slots), max_rank))
    complete = (
        status.filter(F.size("missing") == 0)
        .groupBy("listener_id")
        .agg(F.max("opening").alias("last_complete"))
    )
    missing_offset = F.array_min("missing") * PAGE_SIZE
    return join_summary(
        status.filter(F.size("missing") > 0), complete, "listener_id", "left"
    ).select(
        "opening.response_id",
        "listener_id",
        F.col("opening.fetched_at").alias("started_at"),
        F.size("missing").alias("missing_pages"),
        F.get(F.lit(list(TIME_RANGES)), (missing_offset / max_rank).cast("int")).alias(
            "first_missing_range"
        ),
        (missing_offset % max_rank).alias("first_missing_offset"),
        F.coalesce(F.col("last_complete") > F.col("opening"), F.lit(False)).alias(
            "made_good"
        ),
    )
