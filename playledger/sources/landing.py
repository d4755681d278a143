"""Raw JSON lines written by the pollers: one response per line, one `kind=<feed>` folder per feed.

Permissive parsing turns a corrupt line into a row of nulls, which looks like an idle player or an artist
without tags and would overwrite valid data. Each line therefore gets a status, and only `ok` lines count as responses:

- `malformed`: not exactly one complete JSON object;
- `invalid`: has an unknown kind, a missing envelope field, or a value of the wrong type;
- `ok`: all other lines. Undeclared fields are ignored and missing fields are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.times import parse_timestamp
from playledger.model.feeds import FEEDS, Feed
from playledger.operators.joins import broadcast_if_small
from playledger.scratch import materialize_with_count

OK = "ok"
INVALID = "invalid"
MALFORMED = "malformed"

# A line is identified by its source file or table and its line number. This key also defines arrival order.
LINE_KEY = ("source", "line_id")

# Metadata for this many blocks, including file names, is about 50 MB to broadcast. At 128 MB each they cover 25 TB.
MAX_BROADCAST_BLOCKS = 200_000

_CORRUPT_RECORD_COLUMN = "_playledger_misfit"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def write_landing_lines(lines_df: DataFrame, folder: str) -> None:
    """Write the bodies to a new landing folder, with file names and lines sorted in arrival order.

    Line breaks inside a body are replaced with tabs, which JSON allows and forbids in the same places.
    """
    single_line_body = F.translate(F.coalesce("body", F.lit("")), "\r\n", "\t\t")
    lines_df.orderBy("kind", *LINE_KEY).select(
        "kind", single_line_body
    ).write.partitionBy("kind").text(folder)


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each text line as `body`, with its `kind`, file path (`source`) and block start offset (`block`)."""
    return text_df.select(
        F.regexp_extract("_metadata.file_path", ".*/kind=([^/]*)/", 1).alias("kind"),
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add `line_id` to freshly read lines: the 1-based line number within each file, regardless of input splits.

    The first pass counts the lines in each block, and the second offsets line numbers by the preceding blocks'
    counts. The text is shuffled only if there are too many blocks to broadcast.
    """
    indexed_df = lines_df.withColumn("read_order", F.monotonically_increasing_id())
    line_count = F.count("*").alias("lines")
    block_window = Window.partitionBy("source").orderBy("block")
    block_counts_df = indexed_df.groupBy("source", "block").agg(
        line_count, F.min("read_order").alias("first")
    )
    blocks_df, num_blocks = materialize_with_count(
        block_counts_df.withColumn(
            "before", F.sum("lines").over(block_window) - F.col("lines")
        )
    )
    index_in_block = F.col("read_order") - F.col("first")
    line_id = F.when(
        index_in_block.between(0, F.col("lines") - 1),
        F.col("before") + index_in_block + 1,
    ).otherwise(
        F.raise_error(
            "the landed files were split differently from when their lines were counted; read them again"
        )
    )
    joined_df = indexed_df.join(
        broadcast_if_small(blocks_df, num_blocks, MAX_BROADCAST_BLOCKS),
        ["source", "block"],
        "left",
    )
    return joined_df.select("source", line_id.alias("line_id"), "kind", "body")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder's lines as `source`, `line_id`, `kind` and `body`."""
    return add_line_numbers(
        add_file_metadata(spark.read.text(folder, recursiveFileLookup=True))
    )


def is_json_object(body: Column) -> Column:
    """Check whether the text is exactly one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is parsed
    as the first element of an array whose only other element must be an appended sentinel.
    """
    sentinel = F.length(body).cast("string")
    json_array = F.concat(F.lit("["), body, F.lit(',{"_end":"'), sentinel, F.lit('"}]'))
    trailing_values = F.slice(
        F.from_json(json_array, "array<struct<_end string>>", _STRICT_JSON_OPTIONS)[
            "_end"
        ],
        2,
        2,
    )
    return F.coalesce(
        body.rlike(r"^\s*\{") & (trailing_values == F.array(sentinel)), F.lit(False)
    )


def _parse_response(body: Column, feed: Feed) -> Column:
    """Parse the body into a typed feed response, or null on a schema mismatch or missing envelope field."""
    raw_columns = {
        **feed.columns,
        "fetched_at": "string",
        _CORRUPT_RECORD_COLUMN: "string",
    }
    raw_response = F.from_json(
        body,
        ", ".join(f"{name} {data_type}" for name, data_type in raw_columns.items()),
        _STRICT_JSON_OPTIONS,
    )

    def convert_and_validate(fields: Column) -> Column:
        response = fields.withField(
            "fetched_at", parse_timestamp(fields["fetched_at"])
        ).dropFields(_CORRUPT_RECORD_COLUMN)
        is_valid = fields[_CORRUPT_RECORD_COLUMN].isNull()
        for name in feed.envelope:
            is_valid &= response[name].isNotNull()
        return F.when(is_valid, response)

    # Transforming a single-element array binds the parsed value to a lambda variable, so the JSON is parsed only once.
    return F.transform(F.array(raw_response), convert_and_validate)[0]


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add `status` and one column per feed containing the parsed response for that feed's `ok` lines."""
    body = F.col("body")
    is_well_formed = F.col("_complete")
    responses = {
        feed.name: F.when(
            is_well_formed & (F.col("kind") == feed.name), _parse_response(body, feed)
        )
        for feed in FEEDS
    }
    status = F.when(~is_well_formed, MALFORMED)
    for name in responses:
        status = status.when(F.col(name).isNotNull(), OK)
    parsed_df = lines_df.withColumn("_complete", is_json_object(body)).withColumns(
        responses
    )
    return parsed_df.withColumn("status", status.otherwise(INVALID)).drop("_complete")


def extract_responses(
    parsed_df: DataFrame, feed: Feed, line_columns: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Extract the feed's valid responses from parsed lines, keeping the given `line_columns`."""
    # Avoid filtering on the response: predicate pushdown would cause the JSON to be parsed again.
    response_fields = F.inline(F.array_compact(F.array(feed.name)))
    return parsed_df.filter(F.col("kind") == feed.name).select(
        *line_columns, response_fields
    )


def damaged_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed and invalid lines with their raw text and status."""
    return parsed_df.filter(F.col("status") != OK).select(
        *LINE_KEY, "kind", "status", "body"
    )
