"""Helpers for reading feeds as streams and processing their micro-batches with `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from playledger.model.feeds import Feed
from playledger.sources.archive import archive_path


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader, optionally limited to `files_per_batch` new files per micro-batch."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def read_feed_stream(
    spark: SparkSession, folder: str, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's responses from the Parquet files that arrive in `folder`."""
    return (
        create_stream_reader(spark, files_per_batch).schema(feed.schema).parquet(folder)
    )


def read_archive_stream(spark: SparkSession, archive: str, feed: Feed) -> DataFrame:
    """Stream a feed's responses directly from an archive. The path is a glob, so it can also match a single file."""
    return read_feed_stream(spark, archive_path(archive, f"{{{feed.name}}}"), feed)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, resuming from `checkpoint`.

    `every` is the trigger interval, such as "5 minutes". Without it, the query processes the available data and stops.
    The last batch is replayed after a failure, so `process_batch` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    return writer.foreachBatch(lambda batch, _: process_batch(batch)).start()
