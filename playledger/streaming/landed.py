"""Incremental ingestion of files from a landing folder."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playledger.model.feeds import Feed
from playledger.plans.landed import quarantine_malformed_lines
from playledger.plans.run import RunReport, run_lines
from playledger.sources.landing import (
    add_file_metadata,
    add_line_numbers,
    parse_lines,
    extract_responses,
)
from playledger.sources.store import Store
from playledger.streaming.batches import start_foreach_batch, create_stream_reader

StreamingJob = Callable[[DataFrame, Store, str, str | None], StreamingQuery]


def run_new_files(
    folder: str, store: Store, checkpoint: str, as_of: datetime, full: bool = False
) -> list[RunReport]:
    """Run the pipeline on the files that have landed since the last call with this `checkpoint`.

    Files are marked as processed only after their run completes, so files from a failed run are retried
    before any newer ones. Returns one report per run, or an empty list if there are no new files.
    """
    reports = []
    query = _start_line_stream(
        folder,
        lambda lines: reports.append(run_lines(lines, store, as_of, full)),
        store,
        checkpoint,
    )
    query.awaitTermination()
    return reports


def stream_landed(
    folder: str,
    jobs: Mapping[str, tuple[Feed, StreamingJob]],
    store: Store,
    checkpoint_root: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Start each named job on its feed's responses in the landing folder, followed by a quarantine query.

    Jobs receive only valid lines; the rest go to `damaged_lines`. Each query checkpoints to its own
    subfolder of `checkpoint_root`.
    """
    queries = []
    for name, (feed, job) in jobs.items():
        raw_lines = create_stream_reader(store.spark, files_per_batch).text(
            f"{folder}/kind={feed.name}", recursiveFileLookup=True
        )
        parsed = parse_lines(
            raw_lines.select(
                F.lit(feed.name).alias("kind"), F.col("value").alias("body")
            )
        )
        queries.append(
            job(
                extract_responses(parsed, feed, line_columns=()),
                store,
                f"{checkpoint_root}/jobs/{name}",
                every,
            )
        )

    def quarantine_batch(lines: DataFrame) -> None:
        quarantine_malformed_lines(lines, store)

    return [
        *queries,
        _start_line_stream(
            folder, quarantine_batch, store, f"{checkpoint_root}/quarantine", every
        ),
    ]


def _start_line_stream(
    folder: str,
    process_batch: Callable[[DataFrame], object],
    store: Store,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    raw_lines = store.spark.readStream.text(folder, recursiveFileLookup=True)
    return start_foreach_batch(
        add_file_metadata(raw_lines),
        lambda batch: process_batch(add_line_numbers(batch)),
        checkpoint,
        every,
    )
