"""Recommend artists that a listener has not played yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.analytics.networks import listener_artist_edges
from playledger.operators.graph import bipartite_communities
from playledger.operators.joins import join_summary
from playledger.operators.ordering import top_n_per_group, with_global_row_number
from playledger.scratch import materialize

_GLOBAL_SEGMENT = "everyone"
_RANKS_PER_CHUNK = 10_000


def _rank_artists_by_segment(interactions: DataFrame, segments: DataFrame) -> DataFrame:
    """Rank artists by descending `score`, per segment and globally. `place` is a row number across all rankings.

    The integer part of a score is the number of the segment's listeners who play the artist. The fractional part
    increases with the artist's global popularity, which breaks ties and ranks artists the segment does not play.
    """
    popularity = (F.count("*") / (F.count("*") + 1)).alias("renown")
    artists = interactions.groupBy("artist_id").agg(popularity)
    counts = (
        interactions.join(segments, "listener_id").groupBy("chart", "artist_id").count()
    )
    by_segment = join_summary(counts, artists, "artist_id").selectExpr(
        "chart", "artist_id", "count + renown as score"
    )
    overall = artists.select(F.lit(_GLOBAL_SEGMENT), "artist_id", "renown")
    return with_global_row_number(
        by_segment.union(overall), ["chart", F.desc("score"), "artist_id"], "place"
    )


def _candidate_ranks(
    interactions: DataFrame, segments: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return enough top ranks from each listener's segment and global rankings to cover `count` unplayed artists."""
    depths = interactions.groupBy("listener_id").agg(
        (F.count("*") + count).alias("depth")
    )
    rank_bounds = rankings.groupBy("chart").agg(
        F.min("place").alias("top"), F.max("place").alias("bottom")
    )
    listeners = depths.join(segments, "listener_id").withColumn(
        "chart", F.explode(F.array("chart", F.lit(_GLOBAL_SEGMENT)))
    )
    last_rank = F.least("bottom", F.col("top") + F.col("depth") - 1)
    # Generate ranks in chunks to avoid building one very large array per listener.
    return (
        join_summary(listeners, rank_bounds, "chart")
        .withColumn(
            "first", F.explode(F.sequence("top", last_rank, F.lit(_RANKS_PER_CHUNK)))
        )
        .withColumn(
            "place",
            F.explode(
                F.sequence(
                    "first", F.least(last_rank, F.col("first") + _RANKS_PER_CHUNK - 1)
                )
            ),
        )
        .select("listener_id", "place")
    )


def recommend_artists(plays: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` unplayed artists for each listener, or all of them if there are fewer.

    Listeners are segmented by community detection on the listener-artist graph, and each is recommended the most
    popular artists in their segment. All plays are used and the results are exact. Rankings are read only to the
    depth each listener needs, so the cost scales linearly with the history.
    """
    edges = materialize(listener_artist_edges(plays))
    interactions = edges.selectExpr("left as listener_id", "right as artist_id")
    listener_communities, _ = bipartite_communities(edges)
    segments = listener_communities.selectExpr(
        "node as listener_id", "concat('segment of ', label) as chart"
    )
    rankings = _rank_artists_by_segment(interactions, segments)
    candidates = (
        _candidate_ranks(interactions, segments, rankings, count)
        .join(rankings, "place")
        .groupBy("listener_id", "artist_id")
        .agg(F.max("score").alias("score"))
        .join(interactions, ["listener_id", "artist_id"], "left_anti")
    )
    recommendations = top_n_per_group(
        candidates, ["listener_id"], [F.desc("score"), "artist_id"], count
    )
    return recommendations.select("listener_id", "position", "artist_id", "score")
