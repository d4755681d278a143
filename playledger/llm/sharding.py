"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second shuffles each
bucket with Fisher-Yates. Concatenating the buckets gives a uniformly random permutation of the corpus,
which is split into shards of equal row counts.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from playledger.llm.frames import group_by_partition_id
from playledger.llm.tickets import (
    count_distinct_records,
    with_shuffle_keys,
    shuffle_keys_from_counts,
)

BUCKET_BYTES = 32 * 2**20
# One start offset per bucket is broadcast, which takes 32 MB at this limit.
MAX_BUCKETS = 2**22


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a zero-based `shard` and a `slot`, its consecutive zero-based position in that shard.

    Shard row counts differ by at most one. The result depends only on the data and the arguments, not on
    the input partitioning. Each task holds one bucket of about `bucket_bytes` in memory at a time.

    Rows with null or empty values are kept, and a text larger than `bucket_bytes` just enlarges its bucket.
    Duplicate rows are assigned independently. With fewer rows than shards, the trailing shards are empty.
    Existing `shard` and `slot` columns are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    record_counts = count_distinct_records(df)
    buckets = max(shards, math.ceil(record_counts.total_bytes / bucket_bytes))
    if buckets > MAX_BUCKETS:
        raise ValueError(
            f"{buckets} buckets are more than {MAX_BUCKETS}; raise bucket_bytes"
        )
    bucket_col = F.pmod("ticket", F.lit(buckets)).cast("int").alias("bucket")

    bucket_counts = (
        shuffle_keys_from_counts(record_counts, seed)
        .groupBy(bucket_col)
        .count()
        .toArrow()
    )
    bucket_sizes = np.zeros(buckets, np.int64)
    bucket_sizes[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    bucket_offsets = df.sparkSession.sparkContext.broadcast(
        np.cumsum(bucket_sizes) - bucket_sizes
    )
    rows_per_shard, remainder = divmod(int(bucket_sizes.sum()), shards)
    output_schema = (
        StructType()
        .add("record", df.schema.toNullable())
        .add("shard", "integer")
        .add("slot", "long")
    )
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower()
        == "true"
    )
    record_type = to_arrow_type(
        output_schema["record"].dataType, prefers_large_types=use_large_types
    )

    def shuffle_bucket(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        bucket_id = key[0].as_py()
        sorted_indices = np.argsort(table["ticket"].to_numpy())
        order = sorted_indices[
            fisher_yates(len(table), np.random.default_rng([seed % 2**64, bucket_id]))
        ]
        positions = bucket_offsets.value[bucket_id] + np.arange(len(table))
        shard_offsets = np.arange(shards) * rows_per_shard + np.minimum(
            np.arange(shards), remainder
        )
        shard = (
            np.searchsorted(shard_offsets, positions, side="right").astype(np.int32) - 1
        )
        slot = positions - shard_offsets[shard]
        return pa.table(
            {
                "record": table["record"].take(order).cast(record_type),
                "shard": shard,
                "slot": slot,
            }
        )

    grouped = group_by_partition_id(
        with_shuffle_keys(df, record_counts, seed).select("*", bucket_col),
        "bucket",
        buckets,
    )
    return grouped.applyInArrow(shuffle_bucket, output_schema).select(
        "record.*", "shard", "slot"
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of `shuffle_into_shards` to `path` as Parquet partitioned by `shard`, and read it back.

    Each file holds a sorted range of consecutive slots. Fails if `path` already exists.
    """
    sharded = shuffle_into_shards(df, shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of `range(size)`."""
    order = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        order[i], order[j] = order[j], order[i]
    return order
