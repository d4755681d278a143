"""DataFrame utilities shared by several operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Maximum number of 64-bit rows in a Bloom filter, which limits the broadcast to about 64 MB.
FILTER_ROWS = 2**21
# Maximum number of tasks. Above this limit, a task processes several logical partitions sequentially.
MAX_TASKS = 2**17


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(text_col: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text_col, F.lit("")))


def text_digest(text_col: Column | str) -> Column:
    """Return a 16-byte digest to use as the text's join key. Null is hashed as an empty string."""
    return F.unhex(F.md5(F.coalesce(text_col, F.lit(""))))


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to the interval [0, 1)."""
    return F.shiftrightunsigned(hash_col, 11) / float(2**53)


def group_by_partition_id(
    rows: DataFrame, partition_col: str, parts: int
) -> GroupedData:
    """Group by a zero-based partition ID column. Unlike hash partitioning, this balances the load across tasks."""
    return rows.repartitionById(min(parts, MAX_TASKS), partition_col).groupBy(
        partition_col
    )


def sample_by_hash(
    rows: DataFrame, key: str, approx_key_count: int, limit: int, seed: int
) -> DataFrame:
    """Return the first `limit` distinct rows, ordered by a seeded hash of `key`.

    Hashes are uniform, so `approx_key_count` gives a cutoff for dropping non-candidate rows map-side, which avoids
    shuffling them to a single task.
    """
    uniform_hash = hash_to_unit_interval(F.xxhash64(F.lit(seed), key))
    candidates = rows.filter(
        uniform_hash * approx_key_count <= 2 * limit + 100
    ).distinct()
    return candidates.orderBy(uniform_hash, *rows.columns).limit(limit)


def bloom_filter_rows(
    rows: DataFrame, keys: DataFrame, column: str, count: int
) -> DataFrame:
    """Keep rows whose `column` matches one of the `count` keys, plus a few false positives. Only keys are shuffled.

    This is a Bloom filter in plain SQL: each key sets four bits in one row of a table of bounded size.
    """
    slot = F.shiftrightunsigned(F.xxhash64(column), 24).bitwiseAND(
        min(2 ** count.bit_length(), FILTER_ROWS) - 1
    )
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({column}), {shift}) & 63))"
            for shift in (0, 6, 12, 18)
        )
    )
    filter_table = keys.groupBy(slot.alias("filter_slot")).agg(
        F.bit_or(bits).alias("filter_bits")
    )
    all_bits_set = F.col("filter_bits").bitwiseAND(bits) == bits
    return rows.join(
        F.broadcast(filter_table),
        (slot == F.col("filter_slot")) & all_bits_set,
        "left_semi",
    )


def with_scores(
    docs: DataFrame, text_col: str, score: Callable[[pa.Array], pa.Table], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `score` to each batch of texts. Null texts are treated as empty.

    `score` is broadcast together with its model. Only the text column is sent to Python, and nothing is shuffled.
    """
    score_schema = StructType.fromDDL(schema)
    broadcast_scorer = docs.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(score)
    )

    @F.arrow_udf(score_schema)
    def compute_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score_batch = cloudpickle.loads(broadcast_scorer.value)
        for texts in batches:
            yield score_batch(texts).to_struct_array().combine_chunks()

    # Wrap the UDF in a generator expression so it is evaluated only once, even if the caller filters on the scores.
    return docs.drop(*score_schema.names).select(
        "*", F.inline(F.array(compute_scores(sanitize_text(text_col))))
    )
