"""Set similarity search using MinHash and locality-sensitive hashing (LSH), with exact verification."""

import json
import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import join_summary, self_join_within_groups
from playledger.operators.ordering import first_row_per_group
from playledger.scratch import materialize

SIGNATURE_LENGTH = 96
BAND_WIDTH = 5

# Enough bands are sampled for a pair exactly at the threshold to collide in this many on average.
_EXPECTED_BAND_COLLISIONS = 8
_SET_FINGERPRINT_COLUMNS = ["size", "checksum", "second_checksum"]


def find_similar_sets(
    memberships: DataFrame,
    threshold: float,
    min_size: int = 1,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Return pairs `name_a` < `name_b` at or above `threshold`, with their exact `shared` count and `jaccard`.

    `memberships` holds distinct (`name`, `member`) rows. At a threshold of 0.5, about 2% of pairs exactly at
    the threshold are missed, and which ones depends only on the two sets. More similar pairs are rarely missed.
    Identical sets never are: they are deduplicated before the search and expanded afterwards. Each additional
    hash per band doubles the number of bands and makes chance collisions about five times rarer.
    """
    memberships = materialize(memberships)
    signatures = materialize(
        _compute_signatures(memberships).filter(F.col("size") >= min_size)
    )
    distinct_sets = first_row_per_group(signatures, _SET_FINGERPRINT_COLUMNS, ["name"])
    candidates = _find_candidate_pairs(distinct_sets, threshold, band_width)
    verified_pairs = _verify_candidates(candidates, memberships).filter(
        F.col("jaccard") >= threshold
    )

    groups = signatures.groupBy(*_SET_FINGERPRINT_COLUMNS).agg(
        F.min("name").alias("original"), F.count("*").alias("copies")
    )
    duplicate_groups = groups.filter(F.col("copies") > 1)
    identical_pairs = duplicate_groups.selectExpr(
        "original as a", "original as b", "size as shared", "1d as jaccard"
    )
    name_mapping = join_summary(signatures, groups, _SET_FINGERPRINT_COLUMNS).select(
        "original", "name"
    )
    return (
        verified_pairs.unionByName(identical_pairs)
        .join(name_mapping.toDF("a", "one"), "a")
        .join(name_mapping.toDF("b", "other"), "b")
        .filter((F.col("a") != F.col("b")) | (F.col("one") < F.col("other")))
        .selectExpr(
            "least(one, other) as name_a",
            "greatest(one, other) as name_b",
            "shared",
            "jaccard",
        )
    )


def _compute_signatures(memberships: DataFrame) -> DataFrame:
    """Return one row per set with its size, a 128-bit content fingerprint and its MinHash signature."""
    min_hashes_sql = ", ".join(
        f"min(hash({seed}, hashed))" for seed in range(SIGNATURE_LENGTH)
    )
    return (
        memberships.withColumn("hashed", F.xxhash64("member"))
        .groupBy("name")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor("hashed").alias("checksum"),
            F.bit_xor(F.xxhash64("hashed", "member")).alias("second_checksum"),
            F.expr(f"array({min_hashes_sql})").alias("signature"),
        )
    )


def _find_candidate_pairs(
    signatures: DataFrame, threshold: float, band_width: int
) -> DataFrame:
    """Return pairs `a` < `b` that share an LSH bucket and have an estimated similarity near or above `threshold`."""
    rng = random.Random(0)
    band_count = math.ceil(_EXPECTED_BAND_COLLISIONS / threshold**band_width)
    bands = [rng.sample(range(SIGNATURE_LENGTH), band_width) for _ in range(band_count)]
    banded = signatures.withColumn(
        "band", F.explode(F.from_json(F.lit(json.dumps(bands)), "array<array<int>>"))
    )
    bucket = F.xxhash64(
        "band", *(F.col("signature")[F.col("band")[i]] for i in range(band_width))
    )

    size_filter = F.least("a.size", "b.size") >= threshold * F.greatest(
        "a.size", "b.size"
    )
    buckets = banded.select(bucket.alias("bucket"), "name", "size")
    collisions = self_join_within_groups(
        buckets, ["bucket"], (F.col("a.name") < F.col("b.name")) & size_filter
    )
    signature_lookup = signatures.select("name", "size", "signature")
    match_count = F.array_size(
        F.array_remove(
            F.zip_with("signature_a", "signature_b", lambda a, b: a == b), False
        )
    )
    three_sigma = 3 * math.sqrt(threshold * (1 - threshold) / SIGNATURE_LENGTH)
    return (
        collisions.selectExpr("a.name as a", "b.name as b")
        .distinct()
        .join(signature_lookup.toDF("a", "size_a", "signature_a"), "a")
        .join(signature_lookup.toDF("b", "size_b", "signature_b"), "b")
        .filter(match_count >= (threshold - three_sigma) * SIGNATURE_LENGTH)
        .select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"))
    )


def _verify_candidates(candidates: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute each pair's exact overlap and Jaccard similarity with joins, so no set has to fit in a single value."""
    set_members = memberships.select("name", "member")
    shared = F.count("*")
    return (
        candidates.join(set_members.toDF("a", "member"), "a")
        .join(set_members.toDF("b", "member"), ["b", "member"], "left_semi")
        .groupBy("a", "b", "sizes")
        .agg(
            shared.alias("shared"),
            (shared / (F.col("sizes") - shared)).alias("jaccard"),
        )
        .drop("sizes")
    )
