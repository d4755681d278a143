"""Random projections of unit vectors: p-stable LSH to find candidate pairs, and SimHash sketches to filter them.

The projections depend only on the seed and the vector dimension, so every task generates the same ones locally.
"""

import math

import numpy as np

# The bucket width, as a multiple of the search radius, that best separates near pairs from far pairs.
BUCKET_WIDTH_RADII = 4.0
SKETCH_LONGS = 2
SKETCH_BITS = 64 * SKETCH_LONGS


class PStableHashes:
    """P-stable locality-sensitive hashing (LSH) with `projections` projections per table.

    Uses enough tables that a pair exactly at `threshold` collides with probability at least `recall`.
    """

    def __init__(self, threshold: float, projections: int, recall: float, seed: int):
        if not (-1 < threshold < 1 and 0 < recall < 1 and projections > 0):
            raise ValueError(
                "the threshold must lie between -1 and 1, recall between 0 and 1, projections above 0"
            )
        boundary_term = (
            math.sqrt(2 / math.pi)
            / BUCKET_WIDTH_RADII
            * (1 - math.exp(-(BUCKET_WIDTH_RADII**2) / 2))
        )
        collision_prob = math.erf(BUCKET_WIDTH_RADII / math.sqrt(2)) - boundary_term
        self.tables = math.ceil(
            math.log1p(-recall) / math.log1p(-(collision_prob**projections))
        )
        self._width = BUCKET_WIDTH_RADII * math.sqrt(2 - 2 * threshold)
        self._projections = projections
        self._seed = seed % 2**64
        self._drawn: dict[int, tuple[np.ndarray, ...]] = {}

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket in every hash table."""
        directions, offsets, multipliers = self._family(unit_vectors.shape[1])
        bins = np.floor(
            _quantize(unit_vectors) @ directions / self._width + offsets
        ).astype(np.int64)
        return (
            bins.reshape(len(unit_vectors), self.tables, self._projections)
            @ multipliers
        )

    def _family(self, dimensions: int) -> tuple[np.ndarray, ...]:
        if dimensions not in self._drawn:
            rng = np.random.default_rng([self._seed, dimensions])
            count = self.tables * self._projections
            directions = _quantize(rng.standard_normal((dimensions, count)))
            self._drawn[dimensions] = (
                directions,
                rng.random(count),
                rng.integers(2**63, size=self._projections),
            )
        return self._drawn[dimensions]


class SignSketches:
    """Random-hyperplane (SimHash) sketches. Each hyperplane separates two vectors with probability angle / pi.

    A pair exactly at `threshold` is within Hamming distance `max_distance` with probability at least `recall`.
    """

    def __init__(self, threshold: float, recall: float, seed: int):
        flip_prob = math.acos(threshold) / math.pi
        distances = range(SKETCH_BITS + 1)
        pmf = [
            math.comb(SKETCH_BITS, n)
            * flip_prob**n
            * (1 - flip_prob) ** (SKETCH_BITS - n)
            for n in distances
        ]
        self.max_distance = int(np.searchsorted(np.cumsum(pmf), recall))
        self._seed = seed % 2**64

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's sign bits, packed into `SKETCH_LONGS` longs."""
        dimensions = unit_vectors.shape[1]
        planes = np.random.default_rng(
            [self._seed, dimensions, SKETCH_BITS]
        ).standard_normal((dimensions, SKETCH_BITS))
        return np.packbits(
            _quantize(unit_vectors) @ _quantize(planes) > 0, axis=1
        ).view(np.int64)

    def have_company(self, sketches: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of sketches within `max_distance` of another in their group. `offsets` delimits the groups."""
        has_match = np.zeros(len(sketches), bool)
        group_sizes = np.diff(offsets)
        rows = np.arange(len(sketches))
        group_ends = np.repeat(offsets[1:], group_sizes)
        for shift in range(1, group_sizes.max()):
            rows = rows[rows + shift < group_ends[rows]]
            distances = np.bitwise_count(
                (sketches[rows] ^ sketches[rows + shift]).view(np.uint64)
            ).sum(axis=1)
            matched_rows = rows[distances <= self.max_distance]
            has_match[matched_rows] = has_match[matched_rows + shift] = True
        return has_match


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to fixed-point values so that dot products are exact and buckets are reproducible across machines."""
    return np.round(values * 2**20) / 2**20
