"""Store maintenance queries: catalog registration, statistics, compaction and account deletion."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.model.feeds import ARTIST_TAGS, PLAY_POLLS
from playledger.model.tables import (
    ARTIST_GENRES,
    LISTENING_HISTORY,
    TABLES,
    TOP_ARTISTS,
    TOP_TRACKS,
    Table,
)
from playledger.operators.constraints import DERIVED_COLUMNS
from playledger.operators.joins import union_all
from playledger.plans import forgetting
from playledger.plans.compaction import compact, read_with_file_positions
from playledger.plans.genres import enrich_genres
from playledger.plans.history import ingest_history
from playledger.plans.run import run
from playledger.plans.statistics import read_catalog_statistics, update_statistics
from playledger.queries.workspace import (
    ARCHIVED_TABLES,
    ORDINARY_RUN_TIME,
    named,
    create_store_from_archive,
)
from playledger.scratch import materialize
from playledger.sources.archive import read_deletion_requests, read_feed, read_feeds
from playledger.sources.store import Store

_TIMESTAMP_COLUMNS = ("played_at_utc", "observed_at_utc", "refreshed_at_utc")


def _build_overview_sql(database: str, table: Table) -> str:
    def count_distinct_sql(column: str) -> str:
        return (
            f"count(distinct {column})"
            if column in table.columns
            else "cast(null as bigint)"
        )

    timestamp_sql = next(
        (column for column in _TIMESTAMP_COLUMNS if column in table.columns),
        "cast(null as timestamp)",
    )
    return f"""select '{table.name}' as table_name, count(*) as row_count, {count_distinct_sql("listener_id")} as listeners,
        {count_distinct_sql("artist_id")} as artists, max({timestamp_sql}) as latest_at from {database}.{table.name}"""


def _summarize_tables_in_new_session(
    spark: SparkSession, database: str, phase: str
) -> DataFrame:
    summary_df = spark.newSession().sql(
        " union all ".join(_build_overview_sql(database, table) for table in TABLES)
    )
    return spark.createDataFrame(
        summary_df.select(F.lit(phase).alias("phase"), "*").toArrow()
    )


def query_tables_by_name(
    spark: SparkSession, archive: str, as_of: datetime = ORDINARY_RUN_TIME
) -> DataFrame:
    """Summarize each table by its catalog name from a new session, before and after a forced run."""
    with named(create_store_from_archive(spark, archive, *ARCHIVED_TABLES)) as store:
        before_df = _summarize_tables_in_new_session(spark, store.database, "before")
        run(read_feeds(spark, archive), store, as_of, full=True)
        return before_df.union(
            _summarize_tables_in_new_session(spark, store.database, "after")
        )


def update_optimizer_statistics(spark: SparkSession, archive: str) -> DataFrame:
    """Return catalog statistics for the history and genre tables, computed before and after a load."""
    with named(create_store_from_archive(spark, archive, *ARCHIVED_TABLES)) as store:

        def compute_statistics(phase: str) -> DataFrame:
            for table in (tables := (LISTENING_HISTORY, ARTIST_GENRES)):
                update_statistics(store, table)
            stats_df = union_all(
                read_catalog_statistics(store, table) for table in tables
            )
            return stats_df.filter(~F.col("column_name").isin(*DERIVED_COLUMNS)).select(
                F.lit(phase).alias("phase"), "*"
            )

        before_df = compute_statistics("before")
        ingest_history(read_feed(spark, archive, PLAY_POLLS), store)
        enrich_genres(read_feed(spark, archive, ARTIST_TAGS), store)
        return before_df.union(compute_statistics("after"))


def rankings_access_order(spark: SparkSession, archive: str) -> DataFrame:
    """Compact both rankings, sorted by time range and artist, and return each row with its file number and position."""
    store = create_store_from_archive(spark, archive, TOP_TRACKS, TOP_ARTISTS)
    ranking_dfs = []
    for table in (TOP_TRACKS, TOP_ARTISTS):
        compact(store, table)
        ranking_dfs.append(
            read_with_file_positions(store, table).withColumn(
                "table_name", F.lit(table.name)
            )
        )
    detail_columns = (
        "track_name",
        "artist",
        "duration_ms",
        "duration_min",
        "explicit",
        "artist_image_url",
    )
    return union_all(ranking_dfs).select(
        "table_name",
        "position",
        "file_number",
        *TOP_TRACKS.access_order,
        *detail_columns,
    )


def _count_rows_per_listener(store: Store, count_column: str) -> DataFrame:
    def count_rows(table: Table, *group_keys: str) -> DataFrame:
        return (
            store.read(table)
            .groupBy(*group_keys)
            .agg(
                F.lit(table.name).alias("table_name"), F.count("*").alias(count_column)
            )
        )

    listener_counts = (
        count_rows(table, "listener_id")
        for table in TABLES
        if "listener_id" in table.columns
    )
    return union_all([*listener_counts, count_rows(ARTIST_GENRES)])


def forget_listeners(
    spark: SparkSession, archive: str, as_of: datetime = ORDINARY_RUN_TIME
) -> DataFrame:
    """Run the pipeline, then count rows per table and listener before and after applying account deletion requests."""
    store = create_store_from_archive(spark, archive, *ARCHIVED_TABLES)
    run(read_feeds(spark, archive), store, as_of)
    before_df = materialize(_count_rows_per_listener(store, "rows_before"))
    forgetting.forget_listeners(read_deletion_requests(spark, archive), store)
    count_exprs = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("rows_before", "rows_after")
    )
    counts_df = union_all([before_df, _count_rows_per_listener(store, "rows_after")])
    return counts_df.groupBy("table_name", "listener_id").agg(*count_exprs)
