"""Exact Hamming-distance self-join of 64-bit values using a binary trie.

The trie is traversed in node pairs. Each time the two nodes take different branches their distance grows
by one, and a pair that exceeds the maximum distance is pruned along with its subtrees.

Values within distance d match exactly on at least one of d + 1 bit blocks. The trie is therefore built once
per block, with that block rotated to the front, and traversal starts below the block with every node paired
with itself. Pairs too large for one task are split further by Spark shuffles; the rest are traversed within
tasks. A row's node pair is keyed by the smaller `prefix` of the two nodes and their XOR, `differing`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.linking import UnionFind, rebatch_by_group
from playledger.operators.joins import join_summary, union_all
from playledger.scratch import materialize_with_metrics

BITS = 64
VALUES_PER_TASK = 20_000
BITS_PER_SHUFFLE = 4
PAIRS_PER_STEP = 2**16
_NODE_PAIR_KEY = ["turn", "prefix", "differing"]


def hamming_forest(
    nodes: DataFrame, max_distance: int, values_per_task: int = VALUES_PER_TASK
) -> DataFrame:
    """Return `source`-`target` edges between the distinct longs in `node`.

    The edges form the same connected components as the set of all pairs within `max_distance`.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    depth = BITS // (max_distance + 1)
    rotations = F.explode(
        F.sequence(F.lit(0), F.lit(max_distance * depth), F.lit(depth))
    )
    members = nodes.select(
        "node", rotations.alias("turn"), F.lit(0).cast("long").alias("differing")
    )
    members = members.withColumn(
        "bits",
        F.expr(f"shiftleft(node, turn) | shiftrightunsigned(node, {BITS} - turn)"),
    )
    forests = []
    while True:
        candidates, metrics = materialize_with_metrics(
            _filter_candidate_pairs(members, depth),
            largest=F.expr("coalesce(max(size), 0)"),
        )
        fits_in_task = F.col("size") <= max(values_per_task, 2)
        forests.append(
            _traverse_in_partitions(
                candidates.filter(fits_in_task), depth, max_distance
            )
        )
        if metrics["largest"] <= max(values_per_task, 2):
            return union_all(forests)
        step = min(BITS_PER_SHUFFLE, BITS - depth)
        depth += step
        members = candidates.filter(~fits_in_task).select(
            "node", "turn", "bits", _branches(step, depth).alias("differing")
        )
        members = members.filter(F.bit_count("differing") <= max_distance)


def _branches(step: int, depth: int) -> Column:
    """Explode `differing` into every possible XOR mask over the `step` bits ending at `depth`."""
    return F.explode(
        F.array(
            *(
                F.col("differing").bitwiseOR(mask << (BITS - depth))
                for mask in range(2**step)
            )
        )
    )


def _filter_candidate_pairs(members: DataFrame, depth: int) -> DataFrame:
    """Keep rows whose node pair has at least two values to compare, adding the pair's `prefix` and `size`."""
    node_prefix = F.col("bits").bitwiseAND(-1 << (BITS - depth))
    members = members.withColumn(
        "prefix", F.least(node_prefix, node_prefix.bitwiseXOR(F.col("differing")))
    )
    pairs = members.groupBy(*_NODE_PAIR_KEY).agg(
        F.count("*").alias("size"),
        (F.min(node_prefix) < F.max(node_prefix)).alias("two_sided"),
    )
    return join_summary(
        members,
        pairs.filter("two_sided or (differing = 0 and size > 1)").drop("two_sided"),
        _NODE_PAIR_KEY,
    )


def _traverse_in_partitions(
    candidates: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, _NODE_PAIR_KEY):
            bits, differing = (
                batch[name].to_numpy().view(np.uint64) for name in ("bits", "differing")
            )
            forest = UnionFind(len(bits))
            for left, right in walk_pairs(
                bits,
                _starting_pairs(bits, differing, bounds, depth),
                depth,
                max_distance,
            ):
                forest.link(left, right)
            yield pa.record_batch(
                [batch["node"].take(endpoints) for endpoints in forest.edges()],
                ["source", "target"],
            )

    unsigned_order = F.col("bits").bitwiseXOR(-(2**63))
    sorted_df = candidates.repartition(*_NODE_PAIR_KEY).sortWithinPartitions(
        *_NODE_PAIR_KEY, unsigned_order
    )
    return sorted_df.mapInArrow(traverse_partition, "source long, target long")


def _starting_pairs(
    bits: np.ndarray, differing: np.ndarray, bounds: np.ndarray, depth: int
) -> np.ndarray:
    """Build each group's initial node pair from its two prefix ranges, or pair a single range with itself."""
    starts, ends = bounds[:-1], bounds[1:]
    prefixes = bits >> np.uint64(BITS - depth)
    in_left_node = prefixes == np.repeat(prefixes[starts], ends - starts)
    splits = starts + np.add.reduceat(in_left_node, starts, dtype=np.int64)
    distance = np.bitwise_count(differing[starts])
    return np.array(
        [starts, splits, np.where(distance > 0, splits, starts), ends, distance]
    )


def walk_pairs(
    bits: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse node pairs from `depth` to the leaves, yielding indices into `bits` for pairs within `max_distance`.

    A node is a range of the sorted values. The five rows of `pairs` hold the left node's start and end, the
    right node's start and end, and the accumulated distance. Depth-first traversal in batches bounds memory use.
    """
    cumulative_zeros = {
        level: np.r_[0, np.cumsum((bits >> np.uint64(BITS - 1 - level)) & 1 == 0)]
        for level in range(depth, BITS)
    }
    stack = [(depth, pairs)]
    while stack:
        level, (left, left_end, right, right_end, distance) = stack.pop()
        if level == BITS:
            yield left, right
            continue
        zeros = cumulative_zeros[level]
        left_split = left + zeros[left_end] - zeros[left]
        right_split = right + zeros[right_end] - zeros[right]
        children = np.hstack(
            [
                [left, left_split, right, right_split, distance],
                [left_split, left_end, right_split, right_end, distance],
                [left, left_split, right_split, right_end, distance + 1],
                [left_split, left_end, right, right_split, distance + 1],
            ]
        )
        left, left_end, right, right_end, distance = children
        # The last condition drops single-value self-pairs and symmetric duplicates.
        valid_pairs = children[
            :,
            (distance <= max_distance)
            & (left < left_end)
            & (right < right_end)
            & (left < right_end - 1),
        ]
        stack += [
            (level + 1, valid_pairs[:, offset : offset + PAIRS_PER_STEP])
            for offset in range(0, valid_pairs.shape[1], PAIRS_PER_STEP)
        ]
