"""Compaction of the append-only tables, which accumulate small files with every load."""

import json
import math
from collections.abc import Collection, Iterable
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from playledger.model.tables import Table
from playledger.operators.joins import broadcast_if_small, union_all
from playledger.scratch import materialize_with_count
from playledger.sources.files import HadoopFileSystem
from playledger.sources.store import Store

FILE_BYTES = 128 * 2**20
# A single task sorts each file's rows, which take 10 to 30 times their on-disk size in memory.
FILE_ROWS = 1_000_000


def _compute_fingerprint(rows: DataFrame) -> Row:
    """Compute a row count and an order-independent checksum in one scan, without shuffling the rows."""
    # The hash skips nulls, so add null flags to distinguish the same value in different columns.
    row_hash = F.xxhash64(*rows.columns, *(F.isnull(name) for name in rows.columns))
    return rows.agg(F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()


def require_same_rows(old: DataFrame, new: DataFrame) -> None:
    """Raise `RuntimeError` if the DataFrames differ in row count or checksum."""
    if _compute_fingerprint(old) != _compute_fingerprint(new):
        raise RuntimeError("the rewritten rows differ from the stored ones")


def compact(
    store: Store,
    table: Table,
    dates: Collection[date] | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Rewrite a table into a few sorted files: the history by date and newest first, other tables in access order.

    Each file targets `file_bytes` or `FILE_ROWS`, whichever is reached first. The file count of a date partition or
    unpartitioned table never grows, except that a table with an access order gets as many as its row count requires.
    Readers see the old files until the new ones are complete and verified. For routine maintenance, pass the
    recently appended `dates` to leave the rest of the history untouched.
    """
    target_file_count = store.size(table, dates) / file_bytes

    def repartition_for_write(rows: DataFrame) -> DataFrame:
        files_per_date = _allocate_files_per_date(rows, table, target_file_count)
        if table.partition_date:
            return _repartition_by_output_file(rows, table, files_per_date)
        return rows.repartitionByRange(
            files_per_date.get(None, 1), *(table.access_order or table.key)
        )

    store.rewrite(table, require_same_rows, dates, repartition_for_write)


def _allocate_files_per_date(
    rows: DataFrame, table: Table, target_file_count: float
) -> dict[date | None, int]:
    """Allocate files to dates by row count, within the limits of `compact`. Unpartitioned tables use the key None."""
    day = (
        F.col(table.partition_date)
        if table.partition_date
        else F.lit(None).cast("date")
    )
    rows_per_file = (
        rows.select(day.alias("day"), F.input_file_name().alias("file"))
        .groupBy("day", "file")
        .count()
    )
    date_stats = (
        rows_per_file.groupBy("day").agg(F.sum("count"), F.count("*")).collect()
    )
    total_rows = sum(row_count for _, row_count, _ in date_stats)

    def allocate_files(row_count: int, files: int) -> int:
        by_bytes = math.ceil(target_file_count * row_count / total_rows)
        by_rows = math.ceil(row_count / FILE_ROWS)
        return max(
            min(files, by_bytes), by_rows if table.access_order else min(files, by_rows)
        )

    return {
        day: allocate_files(row_count, files) for day, row_count, files in date_stats
    }


def _repartition_by_output_file(
    rows: DataFrame, table: Table, files: dict[date, int]
) -> DataFrame:
    """Assign each date its own range of partition IDs, and hash-partition its rows across that range."""
    start_ids = accumulate(files.values(), initial=0)
    ranges = [
        {"day": str(day), "files": files[day], "first": start_id}
        for day, start_id in zip(files, start_ids)
    ]
    ranges_array = F.from_json(
        F.lit(json.dumps(ranges)), "array<struct<day date, files int, first int>>"
    )
    # Small enough to broadcast: one row per date.
    range_lookup = F.broadcast(
        rows.sparkSession.range(1, numPartitions=1).select(F.inline(ranges_array))
    )
    partition_id = F.col("first") + F.pmod(F.hash(*table.key), F.col("files"))
    with_ranges = rows.join(
        range_lookup.withColumnRenamed("day", table.partition_date),
        table.partition_date,
    )
    return with_ranges.repartitionById(
        max(sum(files.values()), 1), partition_id
    ).select(*rows.columns)


def read_with_file_positions(store: Store, table: Table) -> DataFrame:
    """Read a compacted, unpartitioned table, adding a 1-based `file_number` and global `position` in storage order.

    Files are ordered by their first rows. Only the file statistics, one row per file, are sorted.
    """
    stored = store.spark.read.schema(table.schema).parquet(
        *store.read(table).inputFiles()
    )
    rows = stored.selectExpr(
        "*", "_metadata.file_path as file", "_metadata.row_index as place"
    )
    first_row_key = F.when(
        F.col("place") == 0, F.struct(*(table.access_order or table.key))
    )
    file_stats = rows.groupBy("file").agg(
        F.count("*").alias("size"), F.min(first_row_key).alias("first")
    )
    window = Window.orderBy("first")
    offset_cols = {
        "file_number": F.row_number().over(window),
        "before": F.sum("size").over(window) - F.col("size"),
    }
    file_offsets, file_count = materialize_with_count(
        file_stats.withColumns(offset_cols).select("file", *offset_cols)
    )
    with_offsets = rows.join(broadcast_if_small(file_offsets, file_count), "file")
    return with_offsets.selectExpr(
        "before + place + 1 as position", "file_number", *table.columns
    )


def list_superseded_folders(
    store: Store, table: Table, keep_versions: int = 2
) -> list[str]:
    """List the folders used only by versions older than the last `keep_versions`, for a retention job to delete."""
    versions = [
        store.version(table, number)
        for number in range(1, store.version(table).number + 1)
    ]
    retained_folders = {
        folder
        for version in versions[-max(keep_versions, 1) :]
        for folder in version.folders
    }
    all_folders = {folder for version in versions for folder in version.folders}
    paths = (
        store.path(table, folder) for folder in sorted(all_folders - retained_folders)
    )
    return list(filter(HadoopFileSystem(store.spark, store.root).exists, paths))


def compact_and_report(store: Store, tables: Iterable[Table]) -> DataFrame:
    """Compact the tables and report row, artist and before/after file counts per table and `play_date`, if any."""
    reports = []
    for table in tables:
        date_cols = (
            [F.col(table.partition_date).alias("play_date")]
            if table.partition_date
            else []
        )
        before = store.read(table).select(
            *date_cols, F.input_file_name().alias("old_file")
        )
        compact(store, table)
        after = store.read(table).select(
            *date_cols, "artist_id", F.input_file_name().alias("new_file")
        )
        report = (
            union_all([before.distinct(), after.groupBy(*after.columns).count()])
            .groupBy(["play_date"] if date_cols else [])
            .agg(
                F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
                F.count_distinct("artist_id").alias("artists"),
                F.count_distinct("old_file").alias("files_before"),
                F.count_distinct("new_file").alias("files_after"),
            )
        )
        reports.append(report.select(F.lit(table.name).alias("table_name"), "*"))
    return union_all(reports)
