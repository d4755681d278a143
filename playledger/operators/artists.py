"""Find known artists, identify those missing genres, and look up their genres in tag service responses.

Ids and names are matched exactly. One id can have several names, and one name several ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.tags import GENRES_PER_ARTIST, UNKNOWN_GENRE, normalize_genre
from playledger.operators.flatten import flatten_artist_tags
from playledger.operators.joins import join_summary, union_all
from playledger.operators.ordering import get_latest_responses

ARTIST_COLUMNS = ("artist_id", "artist")


def known_artists(*tables: DataFrame) -> DataFrame:
    """Return the distinct (id, name) pairs across all tables, using a single shuffle."""
    return union_all(table.select(*ARTIST_COLUMNS) for table in tables).distinct()


def known_artist_ids(*tables: DataFrame) -> DataFrame:
    """Return the distinct artist ids across all tables, including null."""
    return union_all(table.select("artist_id") for table in tables).distinct()


def artists_missing_genres(artists: DataFrame, genres: DataFrame) -> DataFrame:
    """Return the artists whose id is `NOT IN` the genre table.

    As in SQL, a null id is kept only if that table is empty. Spark's own `NOT IN` would broadcast the
    table regardless of size, so this uses an anti-join with a null check.
    """
    genres_empty = ~genres.exists()
    return artists.filter(F.col("artist_id").isNotNull() | genres_empty).join(
        genres, "artist_id", "left_anti"
    )


def get_latest_replies(responses: DataFrame) -> DataFrame:
    """Return the latest response for each artist name, truncated to its top tags before the shuffle."""
    top_tags = F.struct(F.slice("toptags.tag", 1, GENRES_PER_ARTIST).alias("tag"))
    return get_latest_responses(responses.withColumn("toptags", top_tags), "artist")


def lookup_artist_tags(
    artists: DataFrame, responses: DataFrame, even_unanswered: Column | bool = False
) -> DataFrame:
    """Join artists to their tags, returning one row per artist and `genre`. Expects one response per name.

    The service is keyed by name only, so artists with the same name get the same genres. An artist without a
    response is dropped, or kept with a null genre if it satisfies the `even_unanswered` condition.
    """
    genres = flatten_artist_tags(responses).select(
        "artist", "position", normalize_genre("tag").alias("genre")
    )
    has_response = F.col("position").isNotNull()
    return (
        join_summary(artists, genres, "artist", "left")
        .filter(has_response | even_unanswered)
        .select(*ARTIST_COLUMNS, "genre")
    )


def dedupe_genres(df: DataFrame) -> DataFrame:
    """Deduplicate by artist id and genre, keeping the lexicographically smallest artist name."""
    return (
        df.groupBy("artist_id", "genre")
        .agg(F.min("artist").alias("artist"))
        .select(*ARTIST_COLUMNS, "genre")
    )


def real_genres(genres: DataFrame) -> DataFrame:
    """Return artist ids and genres, excluding placeholder rows from failed lookups."""
    return genres.filter(F.col("genre") != UNKNOWN_GENRE).select("artist_id", "genre")
