"""Comparisons of the music service's rankings with each other, with genres and with recorded plays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.operators.artists import real_genres
from playledger.operators.flatten import rank_from_pages
from playledger.operators.joins import join_summary, union_all
from playledger.operators.ordering import top_n_per_group
from playledger.operators.snapshots import (
    MAX_TRACK_RANK,
    cap_rankings,
    get_latest_pages,
)

_RANKING_LIST_KEY = ["listener_id", "time_range"]


def top_track_movement(top_tracks: DataFrame, pages: DataFrame) -> DataFrame:
    """Classify each track's rank change between the stored and newly fetched rankings, for lists present in both."""
    ranked = cap_rankings(
        rank_from_pages(get_latest_pages(pages.withColumn("items", F.col("items.id")))),
        MAX_TRACK_RANK,
    )
    incoming = ranked.select(
        *_RANKING_LIST_KEY,
        F.col("entry").alias("track_id"),
        F.col("rank").cast("int").alias("new_rank"),
    )
    incoming = incoming.filter(F.col("track_id").isNotNull())
    stored = top_tracks.select(
        *_RANKING_LIST_KEY, "track_id", F.col("rank").alias("old_rank")
    )
    ranks = (
        union_all([stored, incoming])
        .groupBy(*_RANKING_LIST_KEY, "track_id")
        .agg(F.min("old_rank").alias("old_rank"), F.min("new_rank").alias("new_rank"))
    )
    list_sizes = ranks.groupBy(*_RANKING_LIST_KEY).agg(
        F.least(F.count("old_rank"), F.count("new_rank")).alias("shorter_side")
    )
    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    movement = (
        F.when(old_rank.isNull(), "new")
        .when(new_rank.isNull(), "dropped")
        .when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .otherwise("same")
    )
    comparable_ranks = join_summary(
        ranks,
        list_sizes.filter(F.col("shorter_side") > 0),
        _RANKING_LIST_KEY,
        "left_semi",
    )
    return comparable_ranks.withColumn("movement", movement)


def top_artist_ranges(top_artists: DataFrame, top_tracks: DataFrame) -> DataFrame:
    """Pivot each listener's top artist ranks by time range, adding the artist's top track count and best track rank."""
    join_keys = ["listener_id", "artist_id"]
    rank_exprs = [
        F.min(F.when(F.col("time_range") == f"{term}_term", F.col("rank"))).alias(
            f"{term}_rank"
        )
        for term in ("short", "medium", "long")
    ]
    track_stats = top_tracks.groupBy(*join_keys).agg(
        F.count_distinct("track_id").alias("ranked_tracks"),
        F.min("rank").alias("best_track_rank"),
    )
    return (
        top_artists.groupBy(*join_keys)
        .agg(*rank_exprs)
        .join(track_stats, join_keys, "left")
        .fillna(0, "ranked_tracks")
    )


def top_genres_by_range(
    top_artists: DataFrame, genres: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the most common genres among each listener's top artists, per time range."""
    counts = (
        top_artists.groupBy(*_RANKING_LIST_KEY, "artist_id")
        .agg(F.min("rank").alias("rank"))
        .join(real_genres(genres), "artist_id")
        .groupBy(*_RANKING_LIST_KEY, "genre")
        .agg(F.count("*").alias("artists"), F.min("rank").alias("best_rank"))
    )
    top_genres = top_n_per_group(
        counts, _RANKING_LIST_KEY, [F.desc("artists"), "best_rank", "genre"], limit
    )
    return top_genres.select(
        *_RANKING_LIST_KEY, "position", "genre", "artists", "best_rank"
    )


def ranking_vs_plays(top_tracks: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each top track's rank with its rank by the listener's recorded play count."""
    track_plays = history.filter(F.col("track_id").isNotNull())
    counts = track_plays.groupBy("listener_id", "track_id").agg(
        F.count("*").alias("plays")
    )
    # Rank distinct play counts instead of tracks to limit each window partition to about sqrt(plays) rows.
    rank_window = Window.partitionBy("listener_id").orderBy(F.desc("plays"))
    play_ranks = (
        counts.groupBy("listener_id", "plays")
        .count()
        .select(
            "listener_id",
            "plays",
            (F.sum("count").over(rank_window) - F.col("count") + 1).alias("play_rank"),
        )
    )
    return (
        top_tracks.join(counts, ["listener_id", "track_id"], "left")
        .fillna(0, "plays")
        .join(play_ranks, ["listener_id", "plays"], "left")
        .withColumn("rank_difference", F.col("rank") - F.col("play_rank"))
        .select(
            *_RANKING_LIST_KEY,
            "rank",
            "track_id",
            "plays",
            "play_rank",
            "rank_difference",
        )
    )
