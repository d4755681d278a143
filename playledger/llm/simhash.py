"""Near-duplicate text detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.frames import text_digest
from playledger.llm.linking import assign_components
from playledger.llm.trie_join import hamming_forest
from playledger.operators.joins import broadcast_if_small, join_summary
from playledger.operators.ordering import first_row_per_group
from playledger.scratch import materialize, materialize_with_metrics

HASH_SEED = 42
SHINGLES_PER_BLOCK = 2**16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the 64-bit SimHash of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. Repeated shingles count each time, a text
    shorter than a shingle forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for _ in range(0, len(words), SHINGLES_PER_BLOCK):
        block = np.fromiter(islice(hashes, SHINGLES_PER_BLOCK), "<u8")
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(block)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its `key`, `fingerprint` (a signed long) and `component_id`.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`. `component_id` is the
    minimum key in the document's connected component. Identical fingerprints are deduplicated before the join.

    Null and blank texts have fingerprint 0 and are linked like any other; long texts are not truncated. Duplicate
    rows are preserved. Null keys are linked but never used as the ID, so a component with only null keys has a
    null ID. Empty input gives empty output. Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select(
            F.col(key).alias("id"), _simhash_fingerprint(text_col, shingle_words)
        )
    )
    groups = _with_components(fingerprints, max_distance)
    return groups.select(
        F.col("id").alias(key), F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum key in each of the `near_duplicate_groups`, preserving all columns.

    Null keys sort last. Ties on the key are broken by text digest; if both are equal, an arbitrary one of the
    tied rows is kept.
    """
    id_cols = [F.col(key).alias("id"), text_digest(text_col).alias("digest")]
    fingerprints = materialize(
        docs.select(*id_cols, _simhash_fingerprint(text_col, shingle_words))
    )
    members = materialize(
        _with_components(
            fingerprints.groupBy("id", "digest", "node").count(), max_distance
        )
    )
    canonical = first_row_per_group(
        members, ["component"], [F.asc_nulls_last("id"), "digest"]
    )
    canonical = canonical.select("component", F.struct("id", "digest").alias("leader"))
    flagged = join_summary(members, canonical, "component").withColumn(
        "stays", F.expr("struct(id, digest) = leader")
    )
    duplicates, metrics = materialize_with_metrics(
        flagged.filter("not stays or count > 1").select("id", "digest", "stays"),
        count=F.count("*"),
        repeated_leaders=F.count_if("stays"),
    )

    records = docs.select(*id_cols, F.struct("*").alias("record")).alias("doc")
    join_cond = F.expr("doc.id <=> surplus.id and doc.digest = surplus.digest")
    deduped = records.join(
        broadcast_if_small(duplicates, metrics["count"]).alias("surplus"),
        join_cond,
        "left_anti",
    )
    if metrics["repeated_leaders"]:
        tied_keys = broadcast_if_small(
            duplicates.filter("stays"), metrics["repeated_leaders"]
        ).alias("surplus")
        deduped = deduped.unionByName(
            records.join(tied_keys, join_cond, "left_semi").dropDuplicates(
                ["id", "digest"]
            )
        )
    return deduped.select("record.*")


def _simhash_fingerprint(text_col: str, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            fingerprints = (
                fingerprint(value.as_py() or b"", shingle_words) for value in texts
            )
            yield pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))

    return simhash(F.col(text_col).cast("binary")).alias("node")


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add each row's connected `component` (a representative fingerprint) and its minimum `id` as `component_id`."""
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("id").alias("least_id")))
    edges = materialize(hamming_forest(nodes.select("node"), max_distance))
    components = nodes.join(assign_components(nodes, edges), "node", "left").selectExpr(
        "node",
        "coalesce(component, node) as component",
        "coalesce(component_id, least_id) as component_id",
    )
    return join_summary(fingerprints, components, "node")
