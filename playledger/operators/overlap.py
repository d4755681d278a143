"""Exact nearest neighbours by Jaccard similarity, as a blocked sparse matrix product.

Joining the memberships to themselves would shuffle every pair of sets that a member is in. Instead the
sets are put into blocks of bounded size. One task takes a tile, which is a pair of blocks, counts the
overlaps in memory and returns only each set's best partners. The few sets too large for a block are
counted by an ordinary join. Sets travel as numbers in the order of their names, so a tile holds no text.

A block holds sets of about one size, because two sets' similarity is at most the ratio of their sizes.
Blocks of similar sizes are compared first. After that a set meets only those whose size still allows
them to beat its last partner.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import skew_join, join_summary
from playledger.operators.ordering import top_n_per_group, with_global_row_number
from playledger.scratch import materialize, materialize_with_metrics

BLOCK_ROWS = 2_000_000
MIN_SHARED = 2

# A task works through all of its tile in steps of about this many products, at some 100 bytes each.
_PRODUCTS_AT_ONCE = 250_000
_OVERLAPS = "name bigint, partner bigint, shared bigint, jaccard double"

# The tile functions travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_top_k_similar_sets(
    memberships: DataFrame, limit: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """For each set, its `limit` most similar `partner`s among those that share at least two members with it.

    `memberships` holds distinct rows of a set's `name` (text) and a `member` (integer). The result has
    `name`, `partner`, `shared`, `jaccard` and `position`.
    """
    memberships = materialize(memberships)
    sizes = memberships.groupBy("name").agg(F.count("*").alias("size"))
    sets = with_global_row_number(
        sizes.filter(F.col("size") >= MIN_SHARED), ["name"], "number"
    )
    numbered = join_summary(memberships, sets, "name").selectExpr(
        "number as name", "member", "size"
    )
    closest = _find_top_k_by_numeric_id(numbered, limit, block_rows)
    for column in ("name", "partner"):
        names = sets.selectExpr("number", f"name as {column}")
        closest = join_summary(
            closest.withColumnRenamed(column, "number"), names, "number"
        ).drop("number")
    return closest.select("name", "partner", "shared", "jaccard", "position")


def _find_top_k_by_numeric_id(
    memberships: DataFrame, limit: int, block_rows: int
) -> DataFrame:
    """`closest_sets` for memberships that carry their set's `size`, and a number as its `name`."""
    is_huge = F.col("size") > block_rows
    best_first = [F.desc("jaccard"), F.desc("shared"), "partner"]
    rows, counted = materialize_with_metrics(memberships, huge=F.count_if(is_huge))
    blocked = _assign_blocks(rows.filter(~is_huge), block_rows)
    alike = F.abs(F.col("octave") - F.col("other_octave")) <= 1
    overlaps = _compute_overlaps_by_tile(
        _tiles(blocked.withColumn("bar", F.lit(0.0)), alike), limit
    )
    if counted["huge"]:
        overlaps = overlaps.unionByName(_compute_overlaps_by_join(rows, block_rows))
    so_far = materialize(top_n_per_group(overlaps, ["name"], best_first, limit))

    # Lowering the bar by a hair keeps rounding from ruling out a tie.
    bars = so_far.filter(F.col("position") == limit).selectExpr(
        "name", "jaccard * (1 - 1e-9) as bar"
    )
    rest = _compute_overlaps_by_tile(
        _tiles(
            materialize(blocked.join(bars, "name", "left").fillna(0.0, "bar")), ~alike
        ),
        limit,
    )
    return top_n_per_group(
        so_far.drop("position").unionByName(rest), ["name"], best_first, limit
    )


def _assign_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Add each set's `octave`, the number of binary digits of its size, and its `block` among that octave's."""
    rows = rows.withColumn("octave", F.length(F.bin("size")))
    counts = dict(rows.groupBy("octave").count().collect())
    blocks = F.lit(
        [
            math.ceil(counts.get(octave, 1) / block_rows)
            for octave in range(max(counts, default=0) + 1)
        ]
    )
    return rows.withColumn(
        "block",
        F.pmod(F.xxhash64("name"), blocks[F.col("octave")]) * 64 + F.col("octave"),
    )


def _compute_overlaps_by_join(rows: DataFrame, block_rows: int) -> DataFrame:
    """The overlaps, in both directions, of the sets that are larger than a block with all others."""
    huge = rows.filter(F.col("size") > block_rows).selectExpr(
        "member", "name as partner", "size as partner_size"
    )
    shared = F.count("*")
    overlaps = (
        skew_join(rows, huge, "member", spread_by="name")
        .filter(F.col("name") != F.col("partner"))
        .groupBy("name", "size", "partner", "partner_size")
        .agg(
            shared.alias("shared"),
            (shared / (F.col("size") + F.col("partner_size") - shared)).alias(
                "jaccard"
            ),
        )
    )
    reverse = overlaps.filter(F.col("size") <= block_rows).select(
        "partner", "name", "shared", "jaccard"
    )
    return overlaps.select("name", "partner", "shared", "jaccard").union(reverse)


def _tiles(rows: DataFrame, wanted: Column) -> DataFrame:
    """Copy each row to the `wanted` tiles in which its member is in a set whose size can pass either set's `bar`.

    A pair that can pass a bar thus has all its shared members in its tile. Any other pair may be undercounted,
    which keeps it below the bars all the more.
    """
    size = F.col("size")
    smallest = F.expr("size * bar")
    largest = F.expr("size / greatest(bar, 1e-30)")
    reached = rows.groupBy(
        "member", F.col("block").alias("other"), F.col("octave").alias("other_octave")
    ).agg(
        F.min(size).alias("least"),
        F.max(size).alias("most"),
        F.min(smallest).alias("from"),
        F.max(largest).alias("to"),
    )
    matters = (F.col("most") >= smallest) & (F.col("least") <= largest) | size.between(
        F.col("from"), F.col("to")
    )
    return (
        skew_join(rows, materialize(reached), "member", spread_by="name")
        .filter(wanted & matters)
        .selectExpr(
            "least(block, other) as low",
            "greatest(block, other) as high",
            "block",
            "name",
            "member",
            "size",
        )
    )


def _compute_overlaps_by_tile(tiles: DataFrame, limit: int) -> DataFrame:
    """Each set's best partners in each of its tiles."""

    def best(
        blocks: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _find_top_k_in_tile(*_read_tile(blocks, batches), limit)

    return tiles.groupBy("low", "high").applyInArrow(best, _OVERLAPS)


def _read_tile(
    blocks: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The sorted names of a tile's sets, their sizes, and each block's sets and members, both numbered from 0."""
    parts = {block.as_py(): [] for block in blocks}
    for batch in batches:
        rows = np.stack(
            [batch[column].to_numpy() for column in ("name", "member", "size")]
        )
        for block in parts:
            parts[block].append(rows[:, batch["block"].to_numpy() == block])
    names, members = (
        np.unique(np.hstack([part[row] for side in parts.values() for part in side]))
        for row in (0, 1)
    )
    sizes = np.zeros(len(names), np.int64)
    for side in parts.values():
        for place, part in enumerate(side):
            side[place] = np.stack(
                [np.searchsorted(names, part[0]), np.searchsorted(members, part[1])]
            )
            sizes[side[place][0]] = part[2]
    return names, sizes, [np.hstack(parts.pop(block)) for block in list(parts)]


def _find_top_k_in_tile(
    names: np.ndarray, sizes: np.ndarray, sides: list[np.ndarray], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield the best partners of the first block's sets as they are found, then those of the second block's."""

    def jaccard(found: np.ndarray) -> np.ndarray:
        return found[2] / (sizes[found[0]] + sizes[found[1]] - found[2])

    def best(found: np.ndarray) -> np.ndarray:
        found = found[:, np.lexsort((found[1], -found[2], -jaccard(found), found[0]))]
        return found[
            :, np.arange(found.shape[1]) - np.searchsorted(found[0], found[0]) < limit
        ]

    def named(found: np.ndarray) -> pa.RecordBatch:
        own, partners = names[found[:2]]
        return pa.record_batch(
            {
                "name": own,
                "partner": partners,
                "shared": found[2],
                "jaccard": jaccard(found),
            }
        )

    mirrored = []
    for found in _shared_counts(*sides[0], *sides[-1], len(names)):
        yield named(best(found))
        if len(sides) == 2:
            mirrored.append(found[[1, 0, 2]])
            # Waiting until the pairs have doubled keeps the best so far from being sorted again at every step.
            if sum(part.size for part in mirrored) >= 2 * mirrored[0].size:
                mirrored = [best(np.hstack(mirrored))]
    if mirrored:
        yield named(best(np.hstack(mirrored)))


def _shared_counts(
    sets: np.ndarray,
    members: np.ndarray,
    partners: np.ndarray,
    partner_members: np.ndarray,
    width: int,
) -> Iterator[np.ndarray]:
    """Yield stacked arrays of set, partner and shared members, a bounded amount of work at a time.

    A pair needs two shared members, so it is found without the set's busiest member, who is only looked
    up afterwards. A member of nearly every set therefore causes no quadratic work.
    """
    index = np.sort(partner_members * width + partners)
    starts = np.searchsorted(index, members * width)
    fanout = np.searchsorted(index, (members + 1) * width) - starts

    order = np.lexsort((fanout, sets))
    is_busiest = np.append(np.diff(sets[order]) != 0, True)
    busiest = np.zeros(width, np.int64)
    busiest[sets[order[is_busiest]]] = members[order[is_busiest]]
    others = order[~is_busiest]

    batch = (
        np.bincount(sets[others], fanout[others], width).cumsum() // _PRODUCTS_AT_ONCE
    )
    for rows in np.split(others, np.flatnonzero(np.diff(batch[sets[others]])) + 1):
        counts = fanout[rows]
        reached = np.repeat(
            starts[rows] - counts.cumsum() + counts, counts
        ) + np.arange(counts.sum())
        pairs, shared = np.unique(
            np.repeat(sets[rows], counts) * width + index[reached] % width,
            return_counts=True,
        )
        own, partner = np.divmod(pairs, width)
        probes = busiest[own] * width + partner
        shared += index.take(np.searchsorted(index, probes), mode="clip") == probes
        yield np.stack([own, partner, shared])[
            :, (shared >= MIN_SHARED) & (own != partner)
        ]
