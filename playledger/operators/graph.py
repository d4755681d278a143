"""Iterative graph algorithms over a DataFrame of `node`s and a DataFrame of `source`-`target` edges.

Every step is a join and a partial aggregation, so the neighbours of a high-degree node are never collected
in one place. Each iteration is checkpointed to shared storage, which keeps query plans short and limits
recomputation after an executor failure to one iteration.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import join_summary, union_all
from playledger.operators.ordering import first_row_per_group
from playledger.scratch import (
    IterationCheckpointer,
    cached,
    checkpoint_with,
    materialize_with_count,
    materialize_with_metrics,
    get_task_count,
)

EDGES_PER_SHARD = 10_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single pass."""
    both_directions = F.array(
        F.struct("source", "target"),
        F.struct(F.col("target").alias("source"), F.col("source").alias("target")),
    )
    return edges.select(
        F.inline(both_directions),
        *(name for name in edges.columns if name not in ("source", "target")),
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's PageRank `score` from edges with a positive `weight`. Scores sum to 1.

    Edges are partitioned once, with high-degree nodes split across shards; after that only scores are shuffled.
    The score of a dangling node (no outgoing edges) is redistributed across all nodes. The redistributed mass is
    whatever did not flow along an edge, so it is derived from one sum computed while checkpointing the iteration.
    """
    outgoing_stats = edges.groupBy("source").agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("*") / EDGES_PER_SHARD).alias("shards"),
    )
    # A zero-weight self-loop keeps every node, and its shard count, in each iteration's result.
    self_loops = nodes.selectExpr("node as source", "node as target", "0 as weight")
    links, graph_metrics = materialize_with_metrics(
        join_summary(edges.unionByName(self_loops), outgoing_stats, "source", "left")
        .fillna(1, ["total", "shards"])
        .select(
            F.col("source").alias("node"),
            F.pmod(F.xxhash64("target"), "shards").alias("shard"),
            "target",
            (damping * F.col("weight") / F.col("total")).alias("share"),
            F.when(F.col("weight") == 0, F.col("shards")).alias("shards"),
        ),
        nodes=F.count("shards"),
    )
    num_nodes = max(graph_metrics["nodes"], 1)

    with cached(links.repartition(get_task_count(links), "node", "shard")) as links:
        contributions = links.withColumn("score", F.lit(1 / num_nodes))
        for _ in range(iterations):
            inflows, iteration_metrics = checkpoint_with(
                contributions.groupBy("target").agg(
                    F.expr("sum(score * share) as inflow"),
                    F.expr("max(shards) as shards"),
                ),
                flowed=F.expr("coalesce(sum(inflow), 0)"),
            )
            scores = inflows.withColumn(
                "score", F.col("inflow") + (1 - iteration_metrics["flowed"]) / num_nodes
            )
            sharded_scores = scores.selectExpr(
                "target as node", "explode(sequence(0, shards - 1)) as shard", "score"
            )
            contributions = links.join(
                sharded_scores.hint("shuffle_hash"), ["node", "shard"]
            )
    return scores.selectExpr("target as node", "score")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its `component`, the smallest node id in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which converge in a roughly logarithmic number of iterations even on long chains.
    Edges always point from the larger node id to the smaller.
    """
    oriented_edges = edges.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("source"),
        F.least("source", "target").alias("target"),
    )
    fingerprint_exprs = {
        "edges": F.count("*"),
        "checksum": F.bit_xor(F.xxhash64("source", "target")),
    }
    checkpointer = IterationCheckpointer()
    star_edges, prev_metrics = checkpointer.advance(
        oriented_edges.distinct(), **fingerprint_exprs
    )
    while True:
        star_edges, metrics = checkpointer.advance(
            _small_star(_large_star(star_edges)), **fingerprint_exprs
        )
        if metrics == prev_metrics:
            break
        prev_metrics = metrics
    roots = star_edges.select(F.col("source").alias("node"), "target")
    return nodes.join(roots, "node", "left").select(
        "node", F.coalesce("target", "node").alias("component")
    )


def _min_neighbours(oriented_edges: DataFrame) -> DataFrame:
    return oriented_edges.groupBy("source").agg(F.min("target").alias("least"))


def _large_star(oriented_edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbour, if that is smaller than the target."""
    target_minimums = _min_neighbours(oriented_edges).withColumnRenamed(
        "source", "target"
    )
    joined = join_summary(oriented_edges, target_minimums, "target", "left")
    return joined.select(
        "source", F.coalesce("least", "target").alias("target")
    ).distinct()


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_source = F.when(F.col("target") == F.col("least"), F.col("source")).otherwise(
        F.col("target")
    )
    joined = join_summary(
        oriented_edges, _min_neighbours(oriented_edges), "source", "left"
    )
    return joined.select(
        new_source.alias("source"), F.col("least").alias("target")
    ).distinct()


def shortest_paths(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the non-origin nodes reachable from `origins`, each with its distance as `step`.

    A node's `label` is its predecessor: the smallest neighbour that is one step closer to an origin.
    """

    def get_candidates(frontier: DataFrame) -> DataFrame:
        outgoing_edges = edges.join(frontier.selectExpr("node as source"), "source")
        return outgoing_edges.selectExpr(
            "target as node", "source as label", "1 as votes"
        )

    return _propagate_labels_bfs(origins, get_candidates)


def propagate_labels(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the propagated `label` of each reachable non-seed node and the 1-based `step` at which it was assigned.

    As soon as any neighbour is labelled, a node adopts the most common label among its neighbours and propagates it.
    """

    def get_candidates(frontier: DataFrame) -> DataFrame:
        outgoing_edges = edges.join(
            frontier.selectExpr("node as source", "label"), "source"
        )
        return outgoing_edges.groupBy(F.col("target").alias("node"), "label").agg(
            F.count("*").alias("votes")
        )

    return _propagate_labels_bfs(seeds, get_candidates)


def _propagate_labels_bfs(
    start: DataFrame, get_candidates: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Label nodes breadth-first. Each gets the candidate label with the most votes; ties go to the smallest label.

    Candidates must be generated from distinct, symmetric edges, so that any visited neighbour lies in one of
    the last two layers. Every step reads the edges, so they are best materialized.
    """
    layers = [start]
    while True:
        # Visited nodes have null votes, so they sort ahead of their candidate labels and are then dropped.
        candidates = union_all(
            [
                get_candidates(layers[-1]),
                *(layer.select("node") for layer in layers[-2:]),
            ]
        )
        best_labels = first_row_per_group(
            candidates, ["node"], [F.desc_nulls_first("votes"), "label"]
        ).dropna(subset="votes")
        layer, layer_size = materialize_with_count(
            best_labels.select("node", "label", F.lit(len(layers)).alias("step"))
        )
        layers.append(layer)
        if layer_size == 0:
            return union_all(layers[1:])


def bipartite_communities(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the community `label` of each left and right `node`, given distinct `left`-`right` edges with a `weight`.

    Every right node starts in its own community. The two sides are then updated alternately: each node adopts the
    label whose edge weight most exceeds the weight expected from the degrees, which stops hubs from dominating. An
    update can only increase modularity (Barber, 2007) or break a tie towards a smaller label, so convergence is
    guaranteed, and updates run until then. Weights must be integers so that all comparisons are exact.
    """
    left, right = (
        edges.groupBy(side).agg(F.sum("weight").alias(f"{side}_degree"))
        for side in ("left", "right")
    )
    with_degrees = join_summary(join_summary(edges, left, "left"), right, "right")
    edges, graph_metrics = materialize_with_metrics(
        with_degrees, weight=F.expr("coalesce(sum(weight), 0)")
    )

    def update_labels(side: str, other_side: str, labels: DataFrame) -> DataFrame:
        candidates = edges.join(
            labels.select(F.col("node").alias(other_side), "label"), other_side
        )
        node_columns = [
            F.col(side).alias("node"),
            F.col(f"{side}_degree").alias("degree"),
        ]
        votes = candidates.groupBy(*node_columns, "label").agg(
            F.sum("weight").cast("decimal(19,0)").alias("votes")
        )
        volumes = labels.groupBy("label").agg(
            F.sum("degree").cast("decimal(19,0)").alias("volume")
        )
        gain = F.col("votes") * graph_metrics["weight"] - F.col("volume") * F.col(
            "degree"
        )
        best_labels = first_row_per_group(
            join_summary(votes, volumes, "label"), ["node"], [gain.desc(), "label"]
        )
        return best_labels.select("node", "label", "degree")

    right = edges.selectExpr(
        "right as node", "right as label", "right_degree as degree"
    ).distinct()
    left_checkpointer = IterationCheckpointer()
    right_checkpointer = IterationCheckpointer()
    checksum = F.bit_xor(F.xxhash64("node", "label"))
    prev_metrics = None
    while True:
        left, _ = left_checkpointer.advance(
            update_labels("left", "right", right), checksum=checksum
        )
        right, metrics = right_checkpointer.advance(
            update_labels("right", "left", left), checksum=checksum
        )
        if metrics == prev_metrics:
            return left.drop("degree"), right.drop("degree")
        prev_metrics = metrics
