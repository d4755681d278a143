"""Low-cost approximate queries over the full listening history."""

from pyspark.sql import DataFrame, SparkSession

from playledger.analytics import estimates, networks
from playledger.queries.workspace import create_empty_store
from playledger.sources.archive import read_genres, read_history


def approx_artist_audience(spark: SparkSession, archive: str) -> DataFrame:
    """Return each artist's play count and approximate distinct listener count."""
    return estimates.estimate_artist_audience(read_history(spark, archive))


def approx_active_listeners(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate 1-, 7- and 28-day active listeners per genre from stored daily sketches."""
    store = create_empty_store(spark)
    table = estimates.GENRE_DAY_SKETCHES
    store.replace(
        table,
        estimates.genre_day_sketches(
            read_history(spark, archive), read_genres(spark, archive)
        ),
    )
    return estimates.active_listeners(store.read(table))


def approx_duration_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate duration quantiles of played tracks per genre."""
    return estimates.duration_quantiles(
        read_history(spark, archive), read_genres(spark, archive)
    )


def approx_heavy_tracks(spark: SparkSession, archive: str) -> DataFrame:
    """Find heavy-hitter tracks by share of total plays."""
    return estimates.heavy_hitter_tracks(read_history(spark, archive))


def approx_similar_listeners(spark: SparkSession, archive: str) -> DataFrame:
    """Find listener pairs whose sets of played artists have high Jaccard similarity."""
    return networks.similar_listeners(read_history(spark, archive))
