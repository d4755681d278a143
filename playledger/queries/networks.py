"""Graph queries on artists linked by shared listeners or track credits."""

from pyspark.sql import DataFrame, SparkSession

from playledger.analytics import networks
from playledger.model.feeds import PLAY_POLLS
from playledger.sources.archive import read_feed, read_genres, read_history


def related_artists(spark: SparkSession, archive: str) -> DataFrame:
    """Return each artist's top 10 related artists by Jaccard similarity of their listeners."""
    return networks.related_artists(read_history(spark, archive))


def artist_communities(spark: SparkSession, archive: str) -> DataFrame:
    """Detect communities of artists that share listeners."""
    return networks.artist_communities(read_history(spark, archive))


def artist_pagerank(spark: SparkSession, archive: str) -> DataFrame:
    """Compute PageRank over the graph of artist-to-artist play transitions."""
    return networks.artist_pagerank(read_history(spark, archive))


def collaboration_components(spark: SparkSession, archive: str) -> DataFrame:
    """Find connected components of artists linked by shared track credits."""
    return networks.collaboration_components(read_feed(spark, archive, PLAY_POLLS))


def collaboration_distance(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each artist's shortest-path distance to the artist with the most collaborators."""
    return networks.collaboration_distance(read_feed(spark, archive, PLAY_POLLS))


def propagate_genres(spark: SparkSession, archive: str) -> DataFrame:
    """Infer a genre for each untagged artist by label propagation from their collaborators."""
    return networks.propagate_genres(
        read_feed(spark, archive, PLAY_POLLS), read_genres(spark, archive)
    )
