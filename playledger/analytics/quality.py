"""Data quality checks for incoming feeds and profiling of stored tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.tags import normalize_genre
from playledger.functions.times import (
    SECOND,
    micros,
    micros_between,
    utc_date,
    utc_text,
)
from playledger.functions.tracks import list_length, primary_artist
from playledger.model.feeds import (
    ARTIST_TAGS,
    DEVICE_POLLS,
    FEEDS,
    LISTENER_FEEDS,
    PLAY_POLLS,
    TOP_ARTIST_PAGES,
    TOP_TRACK_PAGES,
    Feed,
)
from playledger.model.tables import (
    ARTIST_GENRES,
    AVAILABLE_DEVICES,
    LISTENING_HISTORY,
    TOP_ARTISTS,
    TOP_TRACKS,
    Table,
)
from playledger.operators import flatten
from playledger.operators.constraints import (
    column_rules,
    primary_key_violations,
    violation_count_exprs,
    violation_report,
)
from playledger.operators.joins import join_summary, union_all
from playledger.operators.ordering import with_running_aggregate
from playledger.operators.plays import filter_valid_timestamps
from playledger.operators.snapshots import get_latest_pages
from playledger.scratch import materialize
from playledger.sources.landing import is_json_object


def incoming_key_violations(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find primary keys that would be duplicated if every list entry were stored as is, ignoring redeliveries."""

    def select_keys(entries: DataFrame, *key_cols: Column | str) -> DataFrame:
        key_text = F.concat_ws("/", *key_cols).alias("key_text")
        return entries.select("response_id", "position", "listener_id", key_text)

    plays = filter_valid_timestamps(flatten.flatten_play_times(feeds[PLAY_POLLS]))
    devices = flatten.flatten_devices(feeds[DEVICE_POLLS]).filter(
        F.col("device_name").isNotNull()
    )
    keys_by_table = {
        LISTENING_HISTORY: select_keys(
            plays, F.unix_millis("played_at_utc")
        ).distinct(),
        AVAILABLE_DEVICES: select_keys(
            devices, F.unix_seconds("fetched_at"), "device_name"
        ).distinct(),
    }
    for table, feed in ((TOP_TRACKS, TOP_TRACK_PAGES), (TOP_ARTISTS, TOP_ARTIST_PAGES)):
        pages = get_latest_pages(feeds[feed].withColumn("items", F.col("items.id")))
        keys_by_table[table] = select_keys(
            flatten.rank_from_pages(pages), "time_range", "rank"
        )
    all_keys = union_all(
        keys.withColumn("table_name", F.lit(table.name))
        for table, keys in keys_by_table.items()
    )
    return primary_key_violations(all_keys, ["table_name", "listener_id", "key_text"])


def _entry_violations(
    entries: DataFrame, table: Table, columns: list[str]
) -> DataFrame:
    """Return one row per rule on `columns` with the number of flattened entries that violate it.

    Violations are counted per response and divided by its delivery count, which avoids shuffling the
    entries to deduplicate them.
    """
    rules = column_rules(table, columns)
    count_exprs = violation_count_exprs(rules)
    per_response = entries.groupBy("response_id").agg(
        F.count_if(F.col("position") == 1).alias("deliveries"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    totals = per_response.selectExpr(
        *(f"coalesce(sum({name} div deliveries), 0) as {name}" for name in count_exprs)
    )
    return violation_report(totals, table, rules)


def incoming_column_violations(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count incoming values that violate each not-null and length rule, including rules with no violations."""
    tagged_responses = feeds[ARTIST_TAGS].filter(list_length("toptags.tag") > 0)
    genres = flatten.flatten_artist_tags(tagged_responses).withColumn(
        "genre", normalize_genre("tag")
    )
    ids_only = feeds[TOP_TRACK_PAGES].withColumn(
        "items", F.arrays_zip("items.id", "items.artists")
    )
    id_columns = {
        "track_id": F.col("entry.id"),
        "artist_id": primary_artist("entry.artists")["id"],
    }
    checks = [
        (
            flatten.flatten_play_times(feeds[PLAY_POLLS]),
            LISTENING_HISTORY,
            ["played_at_utc"],
        ),
        (
            flatten.rank_from_pages(ids_only).withColumns(id_columns),
            TOP_TRACKS,
            ["time_range", "artist_id", "track_id"],
        ),
        (
            flatten.flatten_top_artists(feeds[TOP_ARTIST_PAGES]),
            TOP_ARTISTS,
            ["time_range", "artist_id"],
        ),
        (
            flatten.flatten_devices(feeds[DEVICE_POLLS]),
            AVAILABLE_DEVICES,
            ["device_name"],
        ),
        (genres, ARTIST_GENRES, ["genre"]),
    ]
    return union_all(_entry_violations(*check) for check in checks)


def _as_text(value: Column, data_type: str) -> Column:
    return utc_text(value) if data_type == "timestamp" else value.cast("string")


def table_statistics(df: DataFrame, table_name: str) -> DataFrame:
    """Compute exact row, null and distinct counts and the min and max of every column.

    Each column is scanned separately, so every value is read once. Value counts are partially aggregated
    before the shuffle, and the statistics are computed over the distinct values.
    """

    def profile_column(name: str, data_type: str) -> DataFrame:
        frequencies = df.groupBy(F.col(name).alias("value")).count()
        return frequencies.agg(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            _as_text(F.min("value"), data_type).alias("min_value"),
            _as_text(F.max("value"), data_type).alias("max_value"),
        )

    return union_all(profile_column(*column) for column in df.dtypes).fillna(
        0, ["row_count", "null_count"]
    )


def landing_schema_drift(lines: DataFrame) -> DataFrame:
    """Report the top-level fields observed for each kind of line, since fixed schemas hide added and removed fields."""
    # Append a null sentinel field to every line, so its count is the total number of lines of that kind.
    fields = F.array_append(
        F.array_distinct(F.json_object_keys("body")), F.lit(None).cast("string")
    )
    counts = (
        lines.filter(is_json_object(F.col("body")))
        .select("kind", "line_id", F.explode(fields).alias("field"))
        .groupBy("kind", "field")
        .agg(F.count("*").alias("lines"), F.min("line_id").alias("first_line_id"))
    )
    counts = materialize(counts)
    totals = counts.filter(F.col("field").isNull()).select(
        "kind", F.col("lines").alias("all_lines")
    )
    is_declared = F.lit(False)
    for feed in FEEDS:
        is_declared |= (F.col("kind") == feed.name) & F.col("field").isin(*feed.columns)
    share = (F.col("lines") / F.col("all_lines")).alias("share")
    field_counts = join_summary(
        counts.filter(F.col("field").isNotNull()), totals, "kind"
    )
    return field_counts.select(
        "kind", "field", "lines", share, "first_line_id", is_declared.alias("declared")
    )


def feed_freshness(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Report duplicate and late response counts and the age of the latest response, per feed and listener.

    A response is late if it arrived after one that was fetched later. Age is measured from the
    latest response across all feeds, not from wall-clock time.
    """
    deliveries = union_all(
        feeds[feed].select(
            F.lit(feed.name).alias("feed"), "listener_id", "response_id", "fetched_at"
        )
        for feed in LISTENER_FEEDS
    )
    responses = with_running_aggregate(
        deliveries.groupBy(*deliveries.columns).count(),
        "first_arrival_fetched_later",
        F.min,
        "response_id",
        keys=["feed", "listener_id"],
        span=-F.unix_date(utc_date("fetched_at")),
        order=[F.desc("fetched_at"), F.desc("response_id")],
    )
    report = responses.groupBy("feed", "listener_id").agg(
        F.count("*").alias("responses"),
        F.sum(F.col("count") - 1).alias("repeats"),
        F.count_if(F.col("first_arrival_fetched_later") < F.col("response_id")).alias(
            "late"
        ),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    max_fetched_at = deliveries.agg(F.max("fetched_at")).scalar()
    return report.withColumn(
        "age_seconds",
        F.floor(micros_between("last_fetched_at", max_fetched_at) / micros(SECOND)),
    )
