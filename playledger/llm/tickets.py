"""Deterministic pseudorandom shuffle keys (the `ticket` column) for every row, including exact duplicates.

A shuffle key is a seeded hash of the row's content and its index among its duplicates. It is independent of
partitioning and row order, so retried tasks produce the same keys, and a row duplicated millions of times
is distributed evenly instead of causing skew.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from playledger.llm.frames import quoted_col
from playledger.scratch import materialize_with_metrics

COPIES_PER_TASK = 10_000
ROW_OVERHEAD_BYTES = 64
_DIGEST = ("digest_high", "digest_low")
_MICROSECONDS = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_EXACT_TIMES = {
    "timeZone": "UTC",
    "timestampFormat": _MICROSECONDS,
    "timestampNTZFormat": _MICROSECONDS,
}


class RecordCounts(NamedTuple):
    """One narrow row per distinct record (digest, `bytes` and `copies`), plus aggregate metrics."""

    records: DataFrame
    total_bytes: int
    most_copies: int


def count_distinct_records(rows: DataFrame, **extra_cols: Column) -> RecordCounts:
    """Count the occurrences of each distinct row in one scan, shuffling only digests and `extra_cols`."""
    size = sum(
        (
            F.coalesce(F.octet_length(col), F.lit(0)).cast("long")
            for col in _hashable_columns(rows)
        ),
        F.lit(0),
    )
    extra_cols["bytes"] = size + ROW_OVERHEAD_BYTES
    digests = rows.select(
        *_row_digest(rows), *(col.alias(name) for name, col in extra_cols.items())
    )
    records, metrics = materialize_with_metrics(
        digests.groupBy(*digests.columns).agg(F.count("*").alias("copies")),
        total_bytes=F.expr("coalesce(sum(bytes * copies), 0)"),
        most_copies=F.expr("coalesce(max(copies), 0)"),
    )
    return RecordCounts(records, **metrics)


def with_shuffle_keys(
    rows: DataFrame, record_counts: RecordCounts, seed: int
) -> DataFrame:
    """Return each row as a `record` struct with its shuffle key, `ticket`. Shuffles only if there are duplicates."""
    records = rows.select(*_row_digest(rows), F.struct("*").alias("record"))
    if record_counts.most_copies <= 1:
        numbered = records.withColumn("copy", F.lit(0).cast("long"))
    else:
        distinct = records.groupBy(*_DIGEST).agg(
            F.first("record").alias("record"), F.count("*").alias("copies")
        )
        numbered = replicate(distinct, record_counts.most_copies)
    return numbered.select("record", _shuffle_key(seed))


def shuffle_keys_from_counts(record_counts: RecordCounts, seed: int) -> DataFrame:
    """Compute the same keys as `with_shuffle_keys` without rescanning the input."""
    return replicate(record_counts.records, record_counts.most_copies).select(
        _shuffle_key(seed)
    )


def replicate(rows: DataFrame, most_copies: int) -> DataFrame:
    """Repeat each row according to its `copies` column, adding a zero-based `copy` index.

    Rows with many copies are first split into chunks and repartitioned, so no single task writes them all.
    """
    copies = F.col("copies")
    first_copy = F.col("first_copy")
    chunks = rows.withColumn("first_copy", F.lit(0).cast("long"))
    if most_copies > COPIES_PER_TASK:
        chunk_starts = F.explode(
            F.sequence(first_copy, copies - 1, F.lit(COPIES_PER_TASK))
        )
        skewed_chunks = chunks.filter(copies > COPIES_PER_TASK).withColumn(
            "first_copy", chunk_starts
        )
        num_tasks = most_copies // COPIES_PER_TASK + 1
        chunks = chunks.filter(copies <= COPIES_PER_TASK).unionByName(
            skewed_chunks.repartition(num_tasks, "first_copy")
        )
    copy_indices = F.when(
        copies > 0,
        F.sequence(first_copy, F.least(copies, first_copy + COPIES_PER_TASK) - 1),
    )
    return chunks.withColumn("copy", F.explode(copy_indices)).drop("first_copy")


def _hashable_columns(rows: DataFrame) -> list[Column]:
    """Return every leaf field as a string or binary column, so any type can be hashed and sized."""
    return [
        leaf
        for field in rows.schema
        for leaf in _serialize_leaf_fields(quoted_col(field.name), field.dataType)
    ]


def _serialize_leaf_fields(col: Column, kind: DataType) -> list[Column]:
    if isinstance(kind, StructType):
        return [
            leaf
            for field in kind
            for leaf in _serialize_leaf_fields(col[field.name], field.dataType)
        ]
    return [
        (
            col
            if isinstance(kind, StringType | BinaryType)
            else F.to_json(F.array(col), _EXACT_TIMES)
        )
    ]


def _row_digest(rows: DataFrame) -> list[Column]:
    """Return two hashes of the whole row. `xxhash64` skips nulls, so each value is prefixed with its column index."""
    parts = [
        part
        for index, col in enumerate(_hashable_columns(rows))
        for part in (F.lit(index), col)
    ]
    return [F.xxhash64(F.lit(name), *parts).alias(name) for name in _DIGEST]


def _shuffle_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *_DIGEST, "copy").alias("ticket")
