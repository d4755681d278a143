"""Genre table audits and listening metrics by genre."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.tags import UNKNOWN_GENRE
from playledger.functions.times import utc_week
from playledger.functions.tracks import duration_minutes, list_length, total_ms
from playledger.model.tables import ARTIST_GENRES
from playledger.operators.artists import (
    ARTIST_COLUMNS,
    known_artists,
    lookup_artist_tags,
    get_latest_replies,
    real_genres,
)
from playledger.operators.constraints import first_violated_rule
from playledger.operators.joins import join_summary, self_join_within_groups


def genre_count_per_artist(genres: DataFrame) -> DataFrame:
    """Count genre rows per artist id and name."""
    return genres.groupBy(*ARTIST_COLUMNS).agg(F.count("*").alias("genre_count"))


def single_genre_artists(genres: DataFrame) -> DataFrame:
    """Find artists with one genre row, a sign of sparse or failed tagging, and return all genres for their id.

    A renamed artist with one genre under each name therefore shows both genres under both names.
    """
    single_genre = genre_count_per_artist(genres).filter(F.col("genre_count") == 1)
    return (
        genres.select("artist_id", "genre")
        .join(single_genre, "artist_id")
        .select("genre", *ARTIST_COLUMNS, "genre_count")
    )


def orphan_genre_artists(
    genres: DataFrame, known_ids: DataFrame, history: DataFrame
) -> DataFrame:
    """Return tagged artists whose id is not in `known_ids`.

    A play with a null artist id could belong to any artist, so orphans are `confirmed` only if no such play
    exists. The confirmed rows match SQL `NOT IN` semantics.
    """
    null_artist_plays = history.filter(F.col("artist_id").isNull())
    orphans = known_artists(genres).join(known_ids, "artist_id", "left_anti")
    return orphans.withColumn("confirmed", ~null_artist_plays.exists())


def stale_genres(genres: DataFrame, tag_responses: DataFrame) -> DataFrame:
    """Return the genres that retagging each artist would add or drop, excluding artists with no current tags."""
    with_tags = get_latest_replies(tag_responses).filter(list_length("toptags.tag") > 0)
    current = lookup_artist_tags(known_artists(genres), with_tags).filter(
        first_violated_rule(ARTIST_GENRES, ["genre"]).isNull()
    )
    stored = genres.join(current, "artist_id", "left_semi")
    combined = current.withColumn("is_current", F.lit(True)).unionByName(
        stored.withColumn("is_current", F.lit(False))
    )
    change_type = F.when(F.every("is_current"), "added").when(
        ~F.some("is_current"), "dropped"
    )
    return (
        combined.groupBy("artist_id", "genre")
        .agg(change_type.alias("change"))
        .filter(F.col("change").isNotNull())
    )


def genre_cooccurrence(genres: DataFrame) -> DataFrame:
    """Compute the shared artist count, Jaccard similarity and lift for each pair of co-occurring genres."""
    tags = real_genres(genres)
    pair_counts = (
        self_join_within_groups(
            tags, ["artist_id"], F.col("a.genre") < F.col("b.genre")
        )
        .groupBy(F.col("a.genre").alias("genre_a"), F.col("b.genre").alias("genre_b"))
        .agg(F.count("*").alias("artists"))
    )
    genre_sizes = tags.groupBy("genre").agg(F.count("*").cast("double"))
    pair_counts = join_summary(
        pair_counts, genre_sizes.toDF("genre_a", "size_a"), "genre_a"
    )
    pair_counts = join_summary(
        pair_counts, genre_sizes.toDF("genre_b", "size_b"), "genre_b"
    )
    intersection_size = F.col("artists")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    tagged_artist_count = tags.agg(
        F.count_distinct("artist_id").cast("double")
    ).scalar()
    return pair_counts.select(
        "genre_a",
        "genre_b",
        "artists",
        (intersection_size / (size_a + size_b - intersection_size)).alias("jaccard"),
        (intersection_size * tagged_artist_count / (size_a * size_b)).alias("lift"),
    )


def listener_genre_mix(history: DataFrame, genres: DataFrame) -> DataFrame:
    """Aggregate plays by listener and genre, splitting each evenly across its artist's genres to avoid double counting."""
    artist_plays = history.groupBy("listener_id", "artist_id").agg(
        F.count("*").alias("plays"), total_ms().alias("ms")
    )
    genres_with_counts = join_summary(
        genres,
        genres.groupBy("artist_id").agg(F.count("*").alias("parts")),
        "artist_id",
    )
    genre_mix = (
        join_summary(artist_plays, genres_with_counts, "artist_id", "left")
        .fillna({"genre": UNKNOWN_GENRE, "parts": 1})
        .groupBy("listener_id", "genre")
        .agg(
            F.sum(F.col("plays") / F.col("parts")).alias("weighted_plays"),
            duration_minutes(F.sum(F.col("ms") / F.col("parts"))).alias("minutes"),
        )
    )
    totals = history.groupBy("listener_id").count()
    share = (F.col("weighted_plays") / F.col("count")).alias("share")
    return join_summary(genre_mix, totals, "listener_id").select(
        *genre_mix.columns, share
    )


def weekly_genre_trends(history: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute each genre's weekly plays, distinct listeners, share of all plays and week-over-week growth."""
    plays = history.withColumn("week_start", utc_week("played_at_utc"))
    weekly = (
        plays.groupBy("week_start", "listener_id", "artist_id")
        .count()
        .join(real_genres(genres), "artist_id")
        .groupBy("week_start", "genre")
        .agg(
            F.sum("count").alias("plays"),
            F.count_distinct("listener_id").alias("listeners"),
        )
    )
    previous_week_window = (
        Window.partitionBy("genre")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        join_summary(weekly, plays.groupBy("week_start").count(), "week_start")
        .withColumn("share", F.col("plays") / F.col("count"))
        .withColumn(
            "previous_plays",
            F.coalesce(F.sum("plays").over(previous_week_window), F.lit(0)),
        )
        .withColumn("growth", F.try_divide("plays", "previous_plays"))
        .drop("count")
    )
