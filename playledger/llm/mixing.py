"""Mixing sources to target weights by Poisson resampling.

Each document is replicated a Poisson-distributed number of times, with its source's sampling `rate` as the
mean. The same rule downsamples large sources and upsamples small ones, and every document is sampled
independently.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.frames import MAX_TASKS, hash_to_unit_interval
from playledger.llm.tickets import (
    RecordCounts,
    replicate,
    count_distinct_records,
    with_shuffle_keys,
)
from playledger.scratch import materialize_with_metrics

PARTITION_BYTES = 32 * 2**20
OUTPUT_COLUMNS = ("rate", "copies", "copy", "shuffle_key")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Resample the sources to their target weights, returning one row per document copy in random order.

    `weights` are relative, and unlisted sources are dropped. By default, a source's weight is its volume to the
    power 1 / `temperature`. Volume is the sum of `size`, or the document count if `size` is omitted, and the
    expected output volume is `epochs` times the input volume. Adds the source's sampling `rate`, the document's
    number of `copies`, the zero-based `copy` index, and `shuffle_key`, by which the output is globally sorted.

    A null source is treated as its own source. Null or negative sizes count as 0. Sources with zero volume are
    dropped and their weight is redistributed. Texts pass through unchanged, even if null, empty or long.
    Duplicate rows are sampled independently, and empty input gives empty output. Existing columns with the output
    names are overwritten.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "the temperature must be positive, and weights and epochs finite and not negative"
        )
    docs = docs.drop(*OUTPUT_COLUMNS)
    volume = F.lit(1.0) if size is None else F.greatest(size.cast("double"), F.lit(0.0))
    record_counts = count_distinct_records(
        docs, source=F.col(source).cast("string"), volume=volume
    )
    rates_df, metrics = _sampling_rates(record_counts, weights, temperature, epochs)

    # The rates are materialized, so Spark can broadcast them based on their actual size, or else split a skewed source.
    join_condition = F.col("record")[source].cast("string").eqNullSafe(F.col("source"))
    uniform_draw = hash_to_unit_interval(F.col("ticket"))
    copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda probability: probability <= uniform_draw)
    )
    joined_df = with_shuffle_keys(docs, record_counts, seed).join(
        rates_df, join_condition
    )
    replicas_df = replicate(
        joined_df.select("record", "ticket", "rate", copies.alias("copies")),
        metrics["most_copies"],
    )

    # The keys are uniform, so equal-width range partitions give a global sort without a sampling pass.
    partitions_by_size = min(math.ceil(metrics["bytes"] / PARTITION_BYTES), MAX_TASKS)
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism, partitions_by_size
    )
    return (
        replicas_df.withColumn(
            "shuffle_key", hash_to_unit_interval(F.xxhash64("ticket", "copy"))
        )
        .select("record.*", *OUTPUT_COLUMNS)
        .repartitionById(
            num_partitions, (F.col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )


def _sampling_rates(
    record_counts: RecordCounts,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> tuple[DataFrame, dict]:
    """Return each source's `rate` and Poisson CDF table, plus the expected output `bytes` and maximum copy count."""
    sources_df = record_counts.records.groupBy("source").agg(
        F.expr("sum(volume * copies) as volume"), F.expr("sum(bytes * copies) as bytes")
    )
    if weights is None:
        sources_df = sources_df.withColumn("weight", F.pow("volume", 1 / temperature))
    else:
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources_df.sparkSession.createDataFrame(
            weight_rows, "name string, weight double"
        )
        sources_df = sources_df.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        )
    sources_df, totals = materialize_with_metrics(
        sources_df.filter("volume > 0"),
        volume=F.expr("coalesce(sum(volume), 0)"),
        weight=F.expr("coalesce(sum(weight), 0)"),
    )

    @F.arrow_udf("fewest long, cumulative array<double>")
    def build_cdf_tables(rates: pa.Array) -> pa.Array:
        return pa.array([poisson_table(rate) for rate in rates.to_pylist()])

    volume_per_weight = (
        epochs * totals["volume"] / totals["weight"] if totals["weight"] else 0.0
    )
    rates_df = sources_df.withColumn(
        "rate", F.col("weight") * volume_per_weight / F.col("volume")
    ).filter("rate > 0")
    return materialize_with_metrics(
        rates_df.select(
            "source", "bytes", "rate", F.inline(F.array(build_cdf_tables("rate")))
        ),
        bytes=F.expr("coalesce(sum(bytes * rate), 0)"),
        most_copies=F.expr("coalesce(max(fewest + size(cumulative)), 0)"),
    )


def poisson_table(mean: float) -> dict:
    """Return the Poisson CDF as `cumulative`, for counts starting at `fewest`.

    The truncated tails have probabilities too small to resolve in double precision.
    """
    half_width = 9 * math.sqrt(mean) + 12
    counts = range(max(0, math.floor(mean - half_width)), math.ceil(mean + half_width))
    cumulative = np.cumsum(
        [
            math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            for count in counts
        ]
    )
    return {"fewest": counts.start, "cumulative": cumulative / cumulative[-1]}
