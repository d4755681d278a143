"""Detect near-duplicate vectors with p-stable LSH (Datar et al., 2004) and exact cosine similarity checks.

On unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each hash table quantizes several Gaussian
projections into bins, and vectors that share all of a table's bins are compared. Identical vectors are deduplicated
before hashing. Large buckets are compared in tiles, each returning counts and a spanning forest instead of pairs.

Random bucket collisions increase with the number of vectors. Bucket members are therefore prefiltered using
16-byte sketches, and a full vector is shuffled only to the buckets that contain a similar sketch.

Vectors within half the threshold angle of a leader form a cluster (`ball`), and are all within the threshold angle
of each other. One comparison with the leader therefore links a vector to its whole cluster, so the cost of a large
group of near-duplicates is linear in its size.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.frames import bloom_filter_rows
from playledger.llm.linking import UnionFind, assign_components, rebatch_by_group
from playledger.llm.projections import SKETCH_LONGS, SignSketches, PStableHashes
from playledger.operators.joins import broadcast_if_small, join_summary
from playledger.operators.ordering import first_row_per_group
from playledger.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

TILE_SIDE = 512
VECTORS_PER_BLOCK = 1024
# Share of the false-negative budget allocated to the sketch filter. The hash tables get the rest.
SKETCH_SHARE = 0.01
_BUCKET = ["scope", "length", "table", "place"]
_TILE = ["bucket", "table", "row", "column"]


def near_duplicate_vectors(
    rows: DataFrame,
    threshold: float,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    projections: int = 12,
    recall: float = 0.99,
    seed: int = 0,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return each vector's `key`, `n_links`, `component_id` and `kept` flag (true for a component's lowest key).

    Vectors are linked if their cosine similarity, in double precision, is at least `threshold` and their `within`
    values are equal. There are no false positives. A pair exactly at the threshold is found with probability
    `recall`, and closer pairs with higher probability. Each additional projection makes random collisions 2.5 times
    rarer, at the cost of 25% more tables.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite value, or has a null
    `within` value. Vectors of different lengths are never linked. Duplicate rows count as separate vectors. A row
    with a null key can be linked, but never provides the component ID and is not kept. Empty input gives empty
    output. Other columns are ignored.
    """
    if not 0 < recall < 1:
        raise ValueError("recall must lie between 0 and 1")
    sketch_miss_rate = SKETCH_SHARE * (1 - recall)
    lsh = PStableHashes(threshold, projections, recall + sketch_miss_rate, seed)
    sketcher = SignSketches(threshold, 1 - sketch_miss_rate, seed)
    scope = F.col(within) if within else F.lit(0)
    vectors = rows.select(
        F.col(key).alias("id"), scope.alias("scope"), F.col(vector).alias("vector")
    )
    is_valid = F.col("scope").isNotNull() & _is_finite_nonzero(F.col("vector"))
    vectors = vectors.withColumn("digest", F.when(is_valid, _vector_digest("vector")))
    distinct_vectors = (
        vectors.filter(is_valid)
        .groupBy("scope", "digest", "vector")
        .agg(F.min("id").alias("least_id"), F.count("*").alias("copies"))
    )
    nodes = materialize(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    )
    candidates, count = materialize_with_count(
        _candidate_buckets(_lsh_entries(nodes, lsh, sketcher), sketcher, tile_side)
    )
    balls = materialize(
        _assign_leader_clusters(
            candidates, bloom_filter_rows(nodes, candidates, "node", count), threshold
        )
    )
    inter_cluster_links = _compare_tiles(
        _tiles(candidates, balls, tile_side), lsh, threshold
    )
    edges = materialize(inter_cluster_links.unionByName(_intra_cluster_links(balls)))

    link_counts = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components = assign_components(
        nodes, edges.filter("source != target").select("source", "target")
    )
    node_summary = nodes.join(
        link_counts.join(components, "node"), "node", "left"
    ).selectExpr(
        "scope",
        "digest",
        "copies - 1 + coalesce(links, 0) as links",
        "coalesce(component_id, least_id) as least_id",
    )
    return join_summary(vectors, node_summary, ["scope", "digest"], "left").select(
        F.col("id").alias(key),
        F.expr("coalesce(links, 0) as n_links"),
        F.expr("coalesce(least_id, id) as component_id"),
        F.expr("coalesce(id = coalesce(least_id, id), false) as kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, so the first check rejects both.
    return F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )


def _vector_digest(vector: str) -> Column:
    """Return a pair of hashes to use as the vector's join key."""
    return F.struct(
        *(F.xxhash64(F.lit(field), vector).alias(field) for field in ("high", "low"))
    )


def _unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to L2-normalized matrix rows, rescaling first to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _blocks_by_dimension(vectors: pa.ListArray) -> Iterator[np.ndarray]:
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield from np.array_split(indices, math.ceil(len(indices) / VECTORS_PER_BLOCK))


def _project_vectors(project: Callable[[np.ndarray], np.ndarray], width: int) -> Column:
    """Normalize each `vector` and apply `project` to produce an array of `width` longs."""

    @F.arrow_udf("array<long>")
    def project_batch(vectors: pa.Array) -> pa.Array:
        projected = np.empty((len(vectors), width), np.int64)
        for block in _blocks_by_dimension(vectors):
            projected[block] = project(_unit_vectors(vectors.take(block)))
        return pa.FixedSizeListArray.from_arrays(projected.ravel(), width).cast(
            pa.list_(pa.int64())
        )

    return project_batch("vector")


def _lsh_entries(
    nodes: DataFrame, lsh: PStableHashes, sketcher: SignSketches
) -> DataFrame:
    """Return one row per `node` and `table`, with the node's `sketch` and its bucket hash as `place`."""
    bins = F.posexplode(_project_vectors(lsh.buckets, lsh.tables)).alias(
        "table", "slabs"
    )
    sketched = nodes.withColumns(
        {
            "length": F.size("vector"),
            "sketch": _project_vectors(sketcher.sketches, SKETCH_LONGS),
        }
    )
    bucketed = sketched.select("*", bins).withColumn(
        "place", F.xxhash64("scope", "length", "table", "slabs")
    )
    return bucketed.select("node", "sketch", *_BUCKET)


def _candidate_buckets(
    entries: DataFrame, sketcher: SignSketches, tile_side: int
) -> DataFrame:
    """Return each `node`'s `bucket` in every `table` where it may have a match, without shuffling vectors.

    Most buckets are singletons. A Bloom filter of the others avoids shuffling the singletons again after the count.
    """
    is_oversized = F.col("count") > tile_side
    shared_buckets, metrics = materialize_with_metrics(
        entries.groupBy("place").count().filter("count > 1"),
        places=F.count("*"),
        overfull=F.count_if(is_oversized),
    )
    candidates = (
        bloom_filter_rows(entries, shared_buckets, "place", metrics["places"])
        .join(
            broadcast_if_small(
                shared_buckets.filter(is_oversized), metrics["overfull"]
            ),
            "place",
            "left",
        )
        .select(
            *entries.columns,
            F.when(is_oversized, F.col("node")).otherwise(-1).alias("salt"),
        )
    )
    members = materialize(_filter_by_sketch(candidates, sketcher))
    # A node belongs to one bucket per table, so the lowest node ID can serve as the bucket ID.
    bucket_ids = members.groupBy(*_BUCKET).agg(F.min("node").alias("bucket"))
    return join_summary(members, bucket_ids, _BUCKET).select("node", "table", "bucket")


def _filter_by_sketch(entries: DataFrame, sketcher: SignSketches) -> DataFrame:
    """Keep the entries whose sketch is similar to another in the same bucket.

    Entries in oversized buckets have a non-negative `salt` that spreads them across tasks, and are always kept.
    """
    schema = entries.select("node", *_BUCKET).schema

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, ["place", "salt"]):
            sketches = batch["sketch"].flatten().to_numpy().reshape(-1, SKETCH_LONGS)
            yield batch.select(schema.names).filter(
                sketcher.have_company(sketches, bounds)
                | (batch["salt"].to_numpy() >= 0)
            )

    return (
        entries.repartition("place", "salt")
        .sortWithinPartitions("place", "salt")
        .mapInArrow(filter_batches, schema)
    )


def _assign_leader_clusters(
    meetings: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return each candidate node with its `copies`, `vector` and cluster ID (`ball`).

    A node's leader is its most frequent bucket ID in `meetings`, the candidate bucket assignments. If the leader is
    close enough, it becomes the cluster ID. Otherwise the node forms a singleton cluster with a negative ID.
    """

    @F.arrow_udf("double")
    def cosine_similarity(vectors: pa.Array, others: pa.Array) -> pa.Array:
        similarities = np.empty(len(vectors))
        for block in _blocks_by_dimension(vectors):
            similarities[block] = np.vecdot(
                _unit_vectors(vectors.take(block)), _unit_vectors(others.take(block))
            )
        return pa.array(similarities)

    counts = meetings.groupBy("node", "bucket").count()
    leaders = first_row_per_group(
        counts, ["node"], [F.desc("count"), "bucket"]
    ).selectExpr("node", "bucket as leader")
    # The epsilon prevents rounding error from linking a pair just below the threshold.
    is_close = (
        cosine_similarity("vector", "leading") >= math.sqrt((1 + threshold) / 2) + 1e-9
    )
    return (
        leaders.join(nodes, "node")
        .join(nodes.selectExpr("node as leader", "vector as leading"), "leader")
        .select(
            "node",
            "copies",
            "vector",
            F.when(is_close, F.col("leader"))
            .otherwise(-1 - F.col("node"))
            .alias("ball"),
        )
    )


def _intra_cluster_links(balls: DataFrame) -> DataFrame:
    """Count the `links` from each node (`source`) to the rest of its cluster, with the leader as `target`."""
    sizes = balls.filter("ball >= 0").groupBy("ball").agg(F.sum("copies").alias("size"))
    return join_summary(balls, sizes, "ball").selectExpr(
        "node as source", "ball as target", "size - copies as links"
    )


def _tiles(meetings: DataFrame, balls: DataFrame, tile_side: int) -> DataFrame:
    """Return the members of each comparison tile, for buckets that contain more than one cluster.

    If a bucket's largest cluster has more than `tile_side` members, it is marked as the `crowd` and gets its own
    blocks, numbered after the others. Two of these blocks are never paired in a tile.
    """
    bucket_key = ["table", "bucket"]
    members = meetings.join(balls.select("node", "ball"), "node")
    largest = F.max(
        F.when(F.col("count") > tile_side, F.struct("count", "ball"))
    ).alias("crowd")
    per_ball = members.groupBy(*bucket_key, "ball").count()
    per_bucket = per_ball.groupBy(*bucket_key).agg(
        F.sum("count").alias("size"), F.count("*").alias("balls"), largest
    )
    grids = per_bucket.filter("balls > 1").selectExpr(
        *bucket_key,
        "crowd.ball as crowd",
        f"ceil((size - coalesce(crowd.count, 0)) / {tile_side}) as blocks",
        f"ceil(coalesce(crowd.count, 0) / {tile_side}) as crowd_blocks",
    )
    block_expr = "if(ball = crowd, blocks + pmod(xxhash64(node), crowd_blocks), pmod(xxhash64(node), blocks)) as block"
    return (
        join_summary(members, grids, bucket_key)
        .selectExpr(
            *bucket_key,
            "node",
            block_expr,
            "if(ball = crowd, blocks, blocks + crowd_blocks) as partners",
        )
        .join(balls, "node")
        .selectExpr("*", "explode(sequence(0, partners - 1)) as other")
        .withColumns(
            {"row": F.least("block", "other"), "column": F.greatest("block", "other")}
        )
        .select(*_TILE, "block", "node", "ball", "copies", "vector")
    )


def _compare_tiles(tiles: DataFrame, lsh: PStableHashes, threshold: float) -> DataFrame:
    """Return, per task and linked node (`source`), the number of `links` found and its union-find root (`target`)."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, _TILE):
            table, row, column, block, ball, copies = (
                batch[name].to_numpy()
                for name in ("table", "row", "column", "block", "ball", "copies")
            )
            union_find, link_counts = UnionFind(len(batch)), np.zeros(
                len(batch), np.int64
            )
            for start, end in pairwise(bounds):
                split = (
                    None
                    if row[start] == column[start]
                    else np.count_nonzero(block[start:end] == row[start])
                )
                unit_vectors = _unit_vectors(batch["vector"][start:end])
                pairs = _find_similar_pairs(unit_vectors, split, threshold)
                if pairs.size:
                    # Avoid double counting: skip pairs that share a cluster or already collided in an earlier table.
                    earlier_buckets = lsh.buckets(unit_vectors).T[: table[start]]
                    left, right = start + _filter_cross_group_pairs(
                        pairs, [ball[start:end], *earlier_buckets]
                    )
                    np.add.at(
                        link_counts, np.r_[left, right], copies[np.r_[right, left]]
                    )
                    union_find.link(left, right)
            linked = np.flatnonzero(link_counts)
            endpoints = [
                batch["node"].take(indices)
                for indices in (linked, union_find.roots[linked])
            ]
            yield pa.record_batch(
                [*endpoints, link_counts[linked]], ["source", "target", "links"]
            )

    sorted_tiles = tiles.repartition(*_TILE).sortWithinPartitions(*_TILE, "block")
    return sorted_tiles.mapInArrow(
        compare_batches, "source long, target long, links long"
    )


def _find_similar_pairs(
    unit_vectors: np.ndarray, split: int | None, threshold: float
) -> np.ndarray:
    """Return similar index pairs, comparing the vectors before `split` with the rest, or all pairs if it is None."""
    if split is None:
        pairs = np.array((unit_vectors @ unit_vectors.T >= threshold).nonzero())
        return pairs[:, pairs[0] < pairs[1]]
    left, right = (unit_vectors[:split] @ unit_vectors[split:].T >= threshold).nonzero()
    return np.array([left, right + split])


def _filter_cross_group_pairs(
    pairs: np.ndarray, groupings: list[np.ndarray]
) -> np.ndarray:
    for group_ids in groupings:
        pairs = pairs[:, group_ids[pairs[0]] != group_ids[pairs[1]]]
        if not pairs.size:
            break
    return pairs
