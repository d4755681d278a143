"""Order-dependent operators that tolerate skewed keys.

A window partitioned only by listener would sort a very active listener's whole history in one task. These
operators split each key's rows into buckets first, and carry only what is needed across bucket boundaries.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.times import floor_time, micros, micros_between, shift_time
from playledger.scratch import checkpoint

TIME_BUCKET_SIZE = timedelta(hours=6)

# `monotonically_increasing_id` stores the row index in this many low bits, and the partition ID in the upper bits.
_INDEX_BITS = 33

Order = Sequence[Column | str]


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `output_col`.

    Spark applies the limit in every map task, so a skewed group is already truncated before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)


def first_row_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Order
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, group_cols, order, 1, "_place").drop("_place")


def get_latest_responses(responses: DataFrame, *group_cols: str) -> DataFrame:
    """Return the most recently fetched response of each group, breaking ties by latest arrival."""
    return first_row_per_group(
        responses, group_cols, [F.desc("fetched_at"), F.desc("response_id")]
    )


def _assign_overlapping_time_buckets(
    rows: DataFrame, time_col: str, offset: timedelta
) -> DataFrame:
    """Assign each row to its time bucket, and copy it to the adjacent one if its time plus `offset` falls there."""
    if abs(offset) > TIME_BUCKET_SIZE:
        raise ValueError(f"cannot look further than {TIME_BUCKET_SIZE}")
    bucket = floor_time(time_col, TIME_BUCKET_SIZE)
    shifted = floor_time(shift_time(time_col, offset), TIME_BUCKET_SIZE)
    buckets = F.when(bucket == shifted, F.array(bucket)).otherwise(
        F.array(bucket, shifted)
    )
    return rows.withColumn("_span", F.explode(buckets))


def with_next_row(
    rows: DataFrame,
    key: str,
    time_col: str,
    tolerance: timedelta,
    columns: Sequence[str] = (),
    ties: Order = (),
) -> DataFrame:
    """Add `next`: the time and `columns` of the key's next row, or null if there is none within `tolerance`."""
    window = Window.partitionBy(key, "_span").orderBy(time_col, *ties)
    within_tolerance = micros_between(time_col, F.col("next")[time_col]) <= micros(
        tolerance
    )
    return (
        _assign_overlapping_time_buckets(rows, time_col, -tolerance)
        .withColumn("next", F.lead(F.struct(time_col, *columns)).over(window))
        .filter(F.col("_span") == floor_time(time_col, TIME_BUCKET_SIZE))
        .withColumn("next", F.when(within_tolerance, F.col("next")))
        .drop("_span")
    )


def as_of_join(
    rows: DataFrame,
    other_rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
    forward: bool = False,
) -> DataFrame:
    """Add `match`: the nearest row of `other_rows` with the same keys, or null if there is none within `tolerance`.

    A backward join matches equal timestamps too; a `forward` join matches only strictly later ones. The
    match is a struct of the other row's non-key columns, and ties are broken by taking the greatest struct.
    """
    value_cols = [name for name in other_rows.columns if name not in keys]
    candidates = _assign_overlapping_time_buckets(
        other_rows, time_col, -tolerance if forward else tolerance
    )
    candidates = candidates.select(
        *keys, time_col, "_span", F.struct(*value_cols).alias("_offer")
    )
    order = (
        [F.desc(time_col), F.asc_nulls_first("_offer")]
        if forward
        else [time_col, F.asc_nulls_last("_offer")]
    )
    running_window = (
        Window.partitionBy(*keys, "_span")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_tolerance = F.abs(
        micros_between(time_col, F.col("match")[time_col])
    ) <= micros(tolerance)
    return (
        rows.withColumn("_span", floor_time(time_col, TIME_BUCKET_SIZE))
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn("match", F.last("_offer", ignorenulls=True).over(running_window))
        .filter(F.col("_offer").isNull())
        .select(*rows.columns, F.when(within_tolerance, F.col("match")).alias("match"))
    )


def with_running_aggregate(
    rows: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value_col: str,
    keys: Sequence[str],
    span: Column,
    order: Order,
) -> DataFrame:
    """Add `output_col`: `agg_func` (sum, min or max) of `value_col` over the key's preceding rows, null if none.

    `span` is a bucket expression that ascends with `order`, such as the date of a timestamp. Each bucket is
    sorted separately, preceded by one carry-over row holding the aggregate of all earlier buckets.
    """
    frame_bounds = (Window.unboundedPreceding, -1)
    rows = rows.withColumns({"_span": span, "_real": F.lit(True)})
    preceding_buckets = (
        Window.partitionBy(*keys).orderBy("_span").rowsBetween(*frame_bounds)
    )
    carry_over = (
        rows.groupBy(*keys, "_span")
        .agg(agg_func(value_col).alias(value_col))
        .withColumns(
            {
                value_col: agg_func(value_col).over(preceding_buckets),
                "_real": F.lit(False),
            }
        )
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_span")
        .orderBy("_real", *order)
        .rowsBetween(*frame_bounds)
    )
    return (
        rows.unionByName(carry_over, allowMissingColumns=True)
        .withColumn(output_col, agg_func(value_col).over(preceding_rows))
        .filter("_real")
        .drop("_span", "_real")
    )


def with_global_row_number(
    rows: DataFrame, order: Order, output_col: str = "position"
) -> DataFrame:
    """Sort all rows and number them from 1, using one task per sorted partition.

    The sorted rows are checkpointed so that their partitions cannot change between counting and
    numbering. One count per partition is collected to the driver.
    """
    ordered = checkpoint(
        rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _INDEX_BITS).cast("int")
    partition_sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[partition_id]
    row_index = F.col("_id").bitwiseAND(2**_INDEX_BITS - 1)
    return ordered.select((offset + row_index).alias(output_col), *rows.columns)
