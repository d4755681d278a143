"""Graph analytics on artists and listeners, based on audience overlap, play transitions and track credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators import graph
from playledger.operators.artists import real_genres
from playledger.operators.joins import join_summary
from playledger.operators.minhash import find_similar_sets
from playledger.operators.overlap import find_top_k_similar_sets
from playledger.operators.sessions import count_transitions
from playledger.scratch import materialize


def _played_artists(history: DataFrame) -> DataFrame:
    return (
        history.select(F.col("artist_id").alias("node"))
        .filter(F.col("node").isNotNull())
        .distinct()
    )


def _artist_listener_pairs(history: DataFrame) -> DataFrame:
    return (
        history.filter(F.col("artist_id").isNotNull())
        .select("artist_id", "listener_id")
        .distinct()
    )


def _with_group_size(members: DataFrame, group_col: str, size_col: str) -> DataFrame:
    sizes = members.groupBy(group_col).agg(F.count("*").alias(size_col))
    return join_summary(members, sizes, group_col).select(*members.columns, size_col)


def related_artists(history: DataFrame, limit: int = 10) -> DataFrame:
    """Return each artist's most similar artists by listener overlap. Results are exact, with no sampling."""
    neighbours = find_top_k_similar_sets(
        _artist_listener_pairs(history).toDF("name", "member"), limit
    )
    return neighbours.selectExpr(
        "name as artist_id",
        "position",
        "partner as related_artist_id",
        "shared as shared_listeners",
        "jaccard",
    )


def similar_listeners(
    history: DataFrame, threshold: float = 0.5, min_artists: int = 10
) -> DataFrame:
    """Find listener pairs with similar artist sets. Scores are exact, but MinHash may occasionally miss a pair."""
    pairs = find_similar_sets(
        _artist_listener_pairs(history).toDF("member", "name"), threshold, min_artists
    )
    return pairs.toDF("listener_a", "listener_b", "shared_artists", "jaccard")


def listener_artist_edges(history: DataFrame) -> DataFrame:
    """Build edges from listeners (`left`) to the artists they play (`right`), with log-scaled plays as `weight`."""
    plays = history.filter(F.col("artist_id").isNotNull()).selectExpr(
        "listener_id as left", "artist_id as right"
    )
    return plays.groupBy("left", "right").agg(
        F.ceil(1000 * F.log1p(F.count("*"))).alias("weight")
    )


def artist_communities(history: DataFrame) -> DataFrame:
    """Detect communities of artists with shared listeners, each identified by its seed artist.

    Label propagation alternates between artists and listeners until convergence. All artist-listener pairs
    are used, and each iteration takes one pass over them.
    """
    _, labels = graph.bipartite_communities(listener_artist_edges(history))
    return _with_group_size(
        labels.toDF("artist_id", "community_id"), "community_id", "community_size"
    )


def artist_pagerank(history: DataFrame) -> DataFrame:
    """Compute PageRank on the graph of artist-to-artist play transitions."""
    transitions = count_transitions(history, "artist_id").filter(
        F.col("source") != F.col("target")
    )
    return graph.pagerank(_played_artists(history), transitions).toDF(
        "artist_id", "score"
    )


def _artist_credit_lists(polls: DataFrame) -> DataFrame:
    """Return the sorted lists of `artists` credited on polled tracks, deduplicated across plays."""
    credits = polls.select(F.explode("items.track.artists").alias("artists"))
    artist_ids = F.sort_array(F.array_distinct(F.array_compact("artists.id")))
    return materialize(credits.select(artist_ids.alias("artists")).distinct())


def _credited_artists(credit_lists: DataFrame) -> DataFrame:
    return credit_lists.select(F.explode("artists").alias("node")).distinct()


def _collaboration_edges(credit_lists: DataFrame) -> DataFrame:
    """Build edges in both directions between artists credited on the same track."""
    pairs = credit_lists.withColumn("source", F.explode("artists")).select(
        "source", F.explode("artists").alias("target")
    )
    return materialize(pairs.filter(F.col("source") != F.col("target")).distinct())


def collaboration_components(polls: DataFrame) -> DataFrame:
    """Find the connected components of the collaboration graph, each identified by its minimum artist id."""
    credit_lists = _artist_credit_lists(polls)
    # Linking each artist to the first in the credit list yields the same components as linking all pairs.
    edges = credit_lists.select(
        F.explode("artists").alias("source"), F.get("artists", 0).alias("target")
    )
    components = graph.connected_components(_credited_artists(credit_lists), edges)
    return _with_group_size(
        components.toDF("artist_id", "component_id"), "component_id", "component_size"
    )


def collaboration_distance(polls: DataFrame) -> DataFrame:
    """Return each artist's distance and predecessor on a shortest path from the artist with the most collaborators."""
    credit_lists = _artist_credit_lists(polls)
    artists = _credited_artists(credit_lists)
    edges = _collaboration_edges(credit_lists)
    degrees = artists.union(edges.select("source")).groupBy("node").count()
    max_degree_node = degrees.orderBy(F.desc("count"), "node").limit(1)
    source_node = materialize(
        max_degree_node.selectExpr("node", "cast(null as string) as label", "0 as step")
    )
    distances = artists.join(
        graph.shortest_paths(source_node, edges).unionByName(source_node),
        "node",
        "left",
    )
    return distances.selectExpr(
        "node as artist_id", "step as distance", "label as via_artist_id"
    )


def propagate_genres(polls: DataFrame, genres: DataFrame) -> DataFrame:
    """Suggest a genre for each untagged credited artist using label propagation on the collaboration graph."""
    credit_lists = _artist_credit_lists(polls)
    seed_labels = real_genres(genres).toDF("node", "label")
    suggested = graph.propagate_labels(seed_labels, _collaboration_edges(credit_lists))
    untagged = _credited_artists(credit_lists).join(seed_labels, "node", "left_anti")
    suggested = untagged.join(suggested, "node", "left")
    return suggested.selectExpr(
        "node as artist_id", "label as genre", "step as round_number"
    )
