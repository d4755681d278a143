"""End-to-end pipeline runs that report the row counts of the stored tables."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.times import as_utc
from playledger.model.tables import (
    ARTIST_GENRES,
    TABLE_REFRESH_LOG,
    TABLES,
    TOP_ARTISTS,
    TOP_TRACKS,
)
from playledger.operators.joins import union_all
from playledger.plans import player, rankings
from playledger.plans.quarantine import count_rejected_records
from playledger.plans.run import run, run_landed, count_table_rows
from playledger.queries.workspace import (
    ARCHIVED_TABLES,
    ORDINARY_RUN_TIME,
    RANKING_RUN_TIME,
    create_empty_store,
    create_store_from_archive,
)
from playledger.scratch import new_folder
from playledger.sources.archive import read_archived_lines, read_feeds
from playledger.sources.landing import write_landing_lines
from playledger.sources.store import Store

# (run time, force full refresh) pairs around two week boundaries.
WEEKLY_SCHEDULE = (
    (datetime(2024, 3, 31, 23, 59, 59, tzinfo=UTC), False),
    (datetime(2024, 4, 1, 23, 59, 59, tzinfo=UTC), False),
    (datetime(2024, 4, 7, 23, 59, 59, tzinfo=UTC), False),
    (ORDINARY_RUN_TIME, True),
)


def scheduled_run(
    spark: SparkSession, archive: str, as_of: datetime = ORDINARY_RUN_TIME
) -> DataFrame:
    """Return table row counts before and after a regular run, which skips the weekly ranking refresh."""
    store = create_store_from_archive(spark, archive, *ARCHIVED_TABLES)
    counts_before = count_table_rows(store, "rows_before")
    run(read_feeds(spark, archive), store, as_of)
    return counts_before.join(count_table_rows(store, "rows_after"), "table_name")


def full_run_from_empty(
    spark: SparkSession, archive: str, as_of: datetime = ORDINARY_RUN_TIME
) -> DataFrame:
    """Bootstrap an empty store with two full runs and return table row counts after each.

    The second run adds genres for the artists loaded by the first run's ranking refresh.
    """
    store = create_empty_store(spark)
    feeds = read_feeds(spark, archive)
    counts_per_run = []
    for run_number in (1, 2):
        run(feeds, store, as_of, full=True)
        counts_per_run.append(
            count_table_rows(store).select(F.lit(run_number).alias("run_number"), "*")
        )
    return union_all(counts_per_run)


def resume_stopped_run(
    spark: SparkSession, archive: str, as_of: datetime = RANKING_RUN_TIME
) -> DataFrame:
    """Return table row counts after a run stops between the two ranking refreshes, and after a rerun."""
    store = create_store_from_archive(spark, archive, *ARCHIVED_TABLES)
    run(read_feeds(spark, archive), store, as_of, stop_after=TOP_TRACKS)
    counts_at_stop = count_table_rows(store, "rows_at_stop")
    reopened_store = Store(spark, store.root)
    run(read_feeds(spark, archive), reopened_store, as_of)
    return counts_at_stop.join(
        count_table_rows(reopened_store, "rows_after"), "table_name"
    )


def run_from_landed_files(
    spark: SparkSession, archive: str, as_of: datetime = ORDINARY_RUN_TIME
) -> DataFrame:
    """Write the archive's raw lines as JSON landing files and return row counts before and after a full run on them."""
    landing_dir = new_folder(spark, "landing")
    write_landing_lines(read_archived_lines(spark, archive), landing_dir)
    store = create_store_from_archive(spark, archive, *ARCHIVED_TABLES)
    counts_before = count_table_rows(store, "rows_before")
    run_landed(landing_dir, store, as_of, full=True)
    return counts_before.join(count_table_rows(store, "rows_after"), "table_name")


def load_counts(
    spark: SparkSession, archive: str, as_of: datetime = ORDINARY_RUN_TIME
) -> DataFrame:
    """Return a run's load metrics: batch plays, new plays, total history rows and genre rows added."""
    store = create_store_from_archive(spark, archive, *ARCHIVED_TABLES)
    report = run(read_feeds(spark, archive), store, as_of, stop_after=ARTIST_GENRES)
    counts = {**vars(report.history), "genres_added": report.genres_added}
    columns = (
        F.lit(count).cast("bigint").alias(name) for name, count in counts.items()
    )
    return spark.range(1, numPartitions=1).select(*columns)


def rejected_records(
    spark: SparkSession, archive: str, as_of: datetime = ORDINARY_RUN_TIME
) -> DataFrame:
    """Count the records quarantined by a full run, per table and violated constraint."""
    store = create_store_from_archive(spark, archive, *ARCHIVED_TABLES)
    run(read_feeds(spark, archive), store, as_of, full=True)
    return count_rejected_records(store)


def create_if_absent(spark: SparkSession, archive: str) -> DataFrame:
    """Create any missing tables, leaving existing ones unchanged, and return table row counts."""
    store = create_store_from_archive(spark, archive, *ARCHIVED_TABLES)
    for table in TABLES:
        store.create_if_absent(table)
    return count_table_rows(store)


def _get_ranking_status(store: Store) -> DataFrame:
    row_counts = count_table_rows(store, tables=(TOP_TRACKS, TOP_ARTISTS))
    return row_counts.join(store.read(TABLE_REFRESH_LOG), "table_name", "left")


def refresh_rankings(
    spark: SparkSession, archive: str, as_of: datetime = RANKING_RUN_TIME
) -> DataFrame:
    """Return each ranking table's row count and refresh log entry after one run."""
    store = create_store_from_archive(spark, archive, TOP_TRACKS, TOP_ARTISTS)
    rankings.refresh_rankings(read_feeds(spark, archive), store, as_of)
    return _get_ranking_status(store)


def weekly_ranking_refresh(
    spark: SparkSession,
    archive: str,
    schedule: Sequence[tuple[datetime, bool]] = WEEKLY_SCHEDULE,
) -> DataFrame:
    """Return each ranking table's row count and refresh log entry after every run in `schedule`.

    Each run reads only the pages fetched at or before its run time.
    """
    store = create_store_from_archive(spark, archive, TOP_TRACKS, TOP_ARTISTS)
    feeds = read_feeds(spark, archive)
    reports = []
    for run_number, (as_of, full) in enumerate(schedule, start=1):
        feeds_as_of = {
            feed: responses.filter(F.col("fetched_at") <= as_utc(as_of))
            for feed, responses in feeds.items()
        }
        refreshed = rankings.refresh_rankings(feeds_as_of, store, as_of, full)
        reports.append(
            _get_ranking_status(store).withColumns(
                {"run_number": F.lit(run_number), "refreshed": F.lit(refreshed)}
            )
        )
    return union_all(reports).select(
        "run_number", "table_name", "refreshed", "row_count", "refreshed_at_utc"
    )


def refresh_player_state(spark: SparkSession, archive: str) -> DataFrame:
    """Load all player polls and return the row counts of the three snapshot tables."""
    store = create_empty_store(spark)
    player.refresh_player_state(read_feeds(spark, archive), store)
    return count_table_rows(
        store, tables=[snapshot.table for snapshot in player.PLAYER_SNAPSHOTS]
    )
