"""Clustering of near-duplicate pairs into connected components.

Each task emits a spanning forest instead of all the pairs it finds. This preserves connectivity with fewer
edges than nodes, however dense the cluster is.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.graph import connected_components
from playledger.operators.joins import join_summary


class UnionFind:
    """Vectorised union-find over the node IDs 0 to `size` - 1."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root nodes and their roots. A root is the smallest ID in its set."""
        members = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return members, self.roots[members]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so that no group spans batches, yielding each batch with its group offsets.

    Only one batch and one group are held in memory at a time.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        columns = [rows[key].to_numpy() for key in keys]
        starts = np.flatnonzero(
            np.r_[
                True, np.any([values[1:] != values[:-1] for values in columns], axis=0)
            ]
        )
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts
        pending = [rows.slice(starts[-1])]
    for rows in pending:
        yield rows, np.array([0, rows.num_rows])


def assign_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each `node` with an edge its `component` and a `component_id`, the component's minimum `least_id`."""
    endpoints_df = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    members_df = connected_components(endpoints_df, edges).join(
        nodes.select("node", "least_id"), "node"
    )
    min_ids_df = members_df.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return join_summary(members_df, min_ids_df, "component").select(
        "node", "component", "component_id"
    )
