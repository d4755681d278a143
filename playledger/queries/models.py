"""Machine learning queries. Predictive models hold out the most recent dates of the history for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from playledger.learning import (
    clusters,
    embeddings,
    forecast,
    genres,
    lapses,
    recommend,
    skips,
)
from playledger.learning.training import holdout_start, played_before
from playledger.sources.archive import read_genres, read_history


def recommend_artists(spark: SparkSession, archive: str) -> DataFrame:
    """Recommend 10 unplayed artists per listener, using only plays before the two-week holdout period."""
    history = read_history(spark, archive)
    return recommend.recommend_artists(
        history.filter(played_before(holdout_start(history)))
    )


def listener_taste_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster listeners into 12 taste segments."""
    return clusters.listener_taste_clusters(
        read_history(spark, archive), read_genres(spark, archive)
    )


def predict_artist_genres(spark: SparkSession, archive: str) -> DataFrame:
    """Predict each played artist's genre from their listeners."""
    return genres.predict_artist_genres(
        read_history(spark, archive), read_genres(spark, archive)
    )


def predict_skips(spark: SparkSession, archive: str) -> DataFrame:
    """Predict the skip probability of each play in the last two weeks."""
    return skips.predict_skips(read_history(spark, archive))


def predict_listener_lapse(spark: SparkSession, archive: str) -> DataFrame:
    """Predict each listener's probability of churn, defined as no plays in the last two weeks."""
    return lapses.predict_listener_lapse(read_history(spark, archive))


def forecast_genre_plays(spark: SparkSession, archive: str) -> DataFrame:
    """Return forecast and actual daily play counts per genre for the last week."""
    return forecast.forecast_genre_plays(
        read_history(spark, archive), read_genres(spark, archive)
    )


def track_embeddings(spark: SparkSession, archive: str) -> DataFrame:
    """Learn an embedding for each track from listening sessions."""
    return embeddings.track_embeddings(read_history(spark, archive))
