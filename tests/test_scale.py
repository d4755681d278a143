"""Query plan properties that only matter at scale, where regressions would otherwise go unnoticed."""

import inspect
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playledger import scratch
from playledger.analytics import genres
from playledger.model.tables import ARTIST_GENRES, RECENTLY_PLAYED, TOP_TRACKS
from playledger.operators import joins
from playledger.operators.joins import join_summary
from playledger.operators.sessions import with_next_play
from playledger.operators.snapshots import find_listeners_with_violations
from playledger.plans.history import store_recent_plays
from playledger.queries import audits, boards, reports, steps
from playledger.sources.store import Store
from tests.builders import make_timestamp, make_history_df, make_play, make_table_df
from tests.catalog import QUERIES
from tests.compare import collect_sorted_rows

# Reproduce, on test-sized data, how a cluster handles tables too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if inspect.getmodule(query) in (audits, boards, reports)
]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def skewed_history(spark):
    """Build a history where one listener has a third of the plays and one artist has another third."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) as listener_id",
        "timestamp_seconds(id * 60) as played_at_utc",
        "if(id % 3 = 1, 'star', cast(id % 5000 as string)) as artist_id",
        "id as duration_ms",
    )


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_reports_avoid_broadcasts_cross_joins_and_python_udfs(
    configured, awkward_archive, name
):
    plan = get_executed_plan(
        QUERIES[name](
            configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}), awkward_archive
        )
    )
    assert not re.search("Broadcast|Cartesian|Python|Pandas|InArrow", plan)


@pytest.mark.parametrize(
    "query",
    [
        audits.poll_load_counts,
        audits.poll_gap_audit,
        audits.conflicting_plays,
        boards.play_devices,
        boards.queue_summary,
        boards.queue_follow_through,
        boards.top_track_movement,
        reports.featured_artist_credits,
        reports.listening_sessions,
    ],
)
def test_unused_nested_track_fields_are_pruned(configured, awkward_archive, query):
    plan = get_executed_plan(
        query(
            configured({"spark.sql.maxMetadataStringLength": "10000"}), awkward_archive
        )
    )
    schemas = re.findall(r"ReadSchema: (\S+)", plan)
    assert schemas and not any("album" in schema for schema in schemas)


@pytest.mark.parametrize(
    "query", [steps.latest_plays, reports.artist_top_listeners, boards.queue_summary]
)
def test_window_group_limit_applies_before_shuffle(spark, awkward_archive, query):
    plan = get_executed_plan(query(spark, awkward_archive))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_skewed_listener_sort_is_distributed_across_tasks(configured):
    plays = with_next_play(skewed_history(configured(LARGE_SCALE_CONF)))
    task_counts = (
        plays.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("next"))
        .collect()
    )
    assert sum(count for _, count in task_counts) == 29_999
    assert max(count for _, count in task_counts) < 3_000


def test_aqe_splits_skewed_key_in_summary_join(configured):
    history = skewed_history(configured(LARGE_SCALE_CONF))
    joined = join_summary(history, history.groupBy("artist_id").count(), "artist_id")
    joined.toArrow()
    assert "skew=true" in get_executed_plan(joined)


@pytest.mark.parametrize(
    "report", [genres.listener_genre_mix, genres.weekly_genre_trends]
)
def test_aqe_splits_skewed_artist_in_genre_join(configured, report):
    spark = configured(LARGE_SCALE_CONF)
    tags = make_table_df(
        spark, ARTIST_GENRES, [("star", None, "pop"), ("7", None, "rock")]
    )
    result = report(skewed_history(spark), tags)
    result.toArrow()
    assert re.search(r"skew=true\) \[artist_id", get_executed_plan(result))


@pytest.mark.parametrize("query", [steps.new_plays, audits.conflicting_plays])
def test_history_lookups_push_down_timestamp_filters(
    configured, awkward_archive, query
):
    plan = get_executed_plan(
        query(
            configured({"spark.sql.maxMetadataStringLength": "100000"}), awkward_archive
        )
    )
    filters = re.findall(
        r"listening_history\.parquet.*PushedFilters: (.*), ReadSchema", plan
    )
    assert filters and all(
        "GreaterThanOrEqual(played_at_utc" in scan_filters for scan_filters in filters
    )


def test_skew_join_distributes_high_fanout_key_across_tasks(configured, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 1000)
    df = (
        configured(LARGE_SCALE_CONF)
        .range(600)
        .selectExpr("if(id < 300, -1, id) as listener_id", "id")
    )
    joined = joins.skew_join(
        df, df.toDF("listener_id", "other"), "listener_id", spread_by="id"
    )
    task_counts = [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(task_counts) == 300 * 300 + 300 and max(task_counts) < 10_000


def test_snapshot_selects_new_and_retained_rows_without_shuffle(
    configured, store, monkeypatch
):
    spark = configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    store = Store(spark, store.root)
    store_recent_plays(
        make_history_df(
            spark, [make_play(listener, make_timestamp(-1)) for listener in (0, 49)]
        ),
        store,
    )

    def spy_replace(table, rows, parts, carried_over, **options):
        plans.extend(
            get_executed_plan(df).partition("BroadcastExchange")[0]
            for df in (rows, carried_over)
        )
        Store.replace(store, table, rows, parts, carried_over, **options)

    monkeypatch.setattr(store, "replace", spy_replace)
    counts = (49, 50, 51, 120)
    store_recent_plays(
        make_history_df(
            spark,
            [
                make_play(count, make_timestamp(n))
                for count in counts
                for n in range(count)
            ],
        ),
        store,
    )
    expected = [
        (0, make_timestamp(-1)),
        *((count, make_timestamp(n)) for count in counts for n in range(count)[-50:]),
    ]
    assert (
        collect_sorted_rows(store.read(RECENTLY_PLAYED), "listener_id", "played_at_utc")
        == expected
    )
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)


def test_violation_check_shuffles_only_keys_and_violations(spark):
    df = make_table_df(
        spark,
        TOP_TRACKS,
        [{"listener_id": 1, "time_range": "a", "rank": 1, "artist_id": "a"}],
    )
    violations = find_listeners_with_violations(df, TOP_TRACKS)
    after_first_shuffle = get_executed_plan(violations).rpartition("Exchange")[0]
    assert after_first_shuffle and "track_id" not in after_first_shuffle
    assert collect_sorted_rows(violations) == [(1, "track_id: not_null")]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first, _ = checkpointer.advance(spark.range(3), size=F.count("*"))
    files = [Path(file.removeprefix("file://")) for file in first.inputFiles()]
    second, _ = checkpointer.advance(first.where("id > 0"), size=F.count("*"))
    assert files and not any(file.exists() for file in files) and second.count() == 2


def test_cluster_without_shared_folder_raises(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "playledger.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_shared_folder(spark)
