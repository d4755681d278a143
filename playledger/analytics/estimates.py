"""Distinct listener counts, quantiles and heavy hitters computed from compact sketches and histograms."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.times import utc_date
from playledger.model.tables import Table
from playledger.operators.joins import join_summary
from playledger.operators.ordering import with_running_aggregate

# HyperLogLog with 2^13 buckets gives a standard error of about 1.2% and uses at most 8 kB per sketch.
SKETCH_BITS = 13
AUDIENCE_PERIODS = (1, 7, 28)
PERCENTILES = (10, 50, 90, 99)

GENRE_DAY_SKETCHES = Table(
    "genre_day_sketches",
    {"genre": "string", "play_date": "date", "plays": "bigint", "listeners": "binary"},
    key=("genre", "play_date"),
)

# A frequent-items sketch with m counters overestimates by at most 3.5 / m of the total item count.
_SKETCH_ERROR = 3.5
# Pre-merge sketches in this many groups so no single task has to merge a sketch from every input split.
_MERGE_GROUPS = 64


def _listener_hll_sketch() -> Column:
    return F.hll_sketch_agg("listener_id", SKETCH_BITS)


def estimate_artist_audience(history: DataFrame) -> DataFrame:
    """Return exact plays and approximate distinct listeners per artist. A hot key costs only one sketch per task."""
    return (
        history.filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_estimate(_listener_hll_sketch()).alias("listeners"),
        )
    )


def genre_day_sketches(history: DataFrame, genres: DataFrame) -> DataFrame:
    """Build `GENRE_DAY_SKETCHES` rows: a play count and a mergeable HLL sketch of listeners per genre and date."""
    return (
        history.groupBy(
            "artist_id", utc_date("played_at_utc").alias("play_date"), "listener_id"
        )
        .count()
        .join(genres, "artist_id")
        .groupBy("genre", "play_date")
        .agg(F.sum("count").alias("plays"), _listener_hll_sketch().alias("listeners"))
    )


def active_listeners(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners per genre over rolling windows ending on each date, using only daily sketches."""
    genre_window = Window.partitionBy("genre").orderBy(F.unix_date("play_date"))
    merged = {
        days: F.hll_union_agg("listeners").over(genre_window.rangeBetween(1 - days, 0))
        for days in AUDIENCE_PERIODS
    }
    estimates = [
        F.hll_sketch_estimate(sketch).alias(f"listeners_{days}d")
        for days, sketch in merged.items()
    ]
    return sketches.select("genre", "play_date", "plays", *estimates)


def duration_quantiles(history: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute track duration percentiles per genre, weighted by play count.

    All plays of a track have the same duration, so a histogram reduces the history to about one row per track
    before the join with genres. This is exact and cheaper than adding every play to a sketch.
    """
    histogram = (
        history.filter(F.col("duration_ms").isNotNull())
        .groupBy("artist_id", "duration_ms")
        .count()
        .join(genres, "artist_id")
        .groupBy("genre", "duration_ms")
        .agg(F.sum("count").alias("count"))
    )
    totals = histogram.groupBy("genre").agg(F.sum("count").alias("plays"))
    duration_seconds = F.floor(F.col("duration_ms") / 1000)
    cumulative = with_running_aggregate(
        histogram,
        "shorter",
        F.sum,
        "count",
        ["genre"],
        duration_seconds,
        ["duration_ms"],
    )
    cumulative_count = F.coalesce("shorter", F.lit(0)) + F.col("count")
    quantiles = [
        F.min(
            F.when(
                100 * cumulative_count >= percentile * F.col("plays"),
                F.col("duration_ms"),
            )
        ).alias(f"p{percentile}_ms")
        for percentile in PERCENTILES
    ]
    return (
        join_summary(cumulative, totals, "genre")
        .groupBy("genre", "plays")
        .agg(*quantiles)
    )


def heavy_hitter_tracks(history: DataFrame, one_in: int = 2000) -> DataFrame:
    """Find tracks with at least `1 / one_in` of all plays, in a single pass with a fixed-size sketch.

    Estimates never undercount and overcount by at most half the threshold. There are no false negatives,
    and no track below half the threshold is reported.
    """
    num_counters = int(2 * _SKETCH_ERROR * one_in)
    sketches = (
        history.filter(F.col("track_id").isNotNull())
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(track_id, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("plays"),
        )
    )
    # Group by a constant so an empty history yields no rows; merging zero sketches would fail.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {2 * one_in})"
        ).alias("tracks"),
        F.sum("plays").alias("total_plays"),
    )
    tracks = merged.select(
        F.inline("tracks").alias("track_id", "estimated_plays"), "total_plays"
    )
    return tracks.filter(F.col("estimated_plays") * one_in >= F.col("total_plays"))
