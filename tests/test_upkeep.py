"""Tests for catalog registration, table statistics, compaction sort order and account deletion."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playledger.__main__ import main
from playledger.model.feeds import PLAY_POLLS
from playledger.model.tables import (
    ARTIST_GENRES,
    LISTENING_HISTORY,
    PLAY_QUEUE,
    TABLES,
    TOP_TRACKS,
)
from playledger.operators.constraints import ConstraintViolation
from playledger.plans import compaction, forgetting
from playledger.plans.compaction import compact, read_with_file_positions
from playledger.plans.forgetting import forget_listeners
from playledger.plans.history import ingest_history, refresh_recent_plays
from playledger.plans.landed import quarantine_malformed_lines
from playledger.plans.statistics import (
    optimizer_rows,
    read_catalog_statistics,
    update_statistics,
)
from playledger.queries import audits_sql, upkeep, upkeep_sql
from playledger.queries.workspace import named
from playledger.sources.archive import archive_path
from playledger.sources.catalog import CatalogStore
from playledger.sources.store import Store
from tests.builders import (
    LINES_SCHEMA,
    make_timestamp,
    make_feed_df,
    make_df,
    make_history_df,
    item,
    make_play,
    make_response,
    make_table_df,
)
from tests.compare import assert_matches_sql, collect_sorted_rows, run_reference_sql


def test_committed_writes_are_visible_to_other_sessions_via_catalog(
    spark, configured, store, awkward_archive
):
    reader = configured({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    store.create_from_export(
        LISTENING_HISTORY, archive_path(awkward_archive, LISTENING_HISTORY.name)
    )
    with named(store) as writer:

        def assert_catalog_matches_store(*tables):
            for table in tables:
                assert reader.table(writer.name(table)).dtypes == list(
                    table.columns.items()
                )
                assert collect_sorted_rows(
                    reader.table(writer.name(table))
                ) == collect_sorted_rows(store.read(table))

        assert_catalog_matches_store(*TABLES)
        writer.append(
            LISTENING_HISTORY,
            make_history_df(
                spark, [make_play(-77, make_timestamp(days=day)) for day in (0, 900)]
            ),
        )
        for position in (1, 2):
            writer.replace(
                PLAY_QUEUE, make_table_df(spark, PLAY_QUEUE, [(1, position)])
            )
        with pytest.raises(ConstraintViolation):
            writer.replace(
                PLAY_QUEUE, make_table_df(spark, PLAY_QUEUE, [(1, 3), (1, 3)])
            )
        assert_catalog_matches_store(LISTENING_HISTORY, PLAY_QUEUE)

        store.replace(PLAY_QUEUE, make_table_df(spark, PLAY_QUEUE, []))
        CatalogStore(spark, store.root, writer.database)
        assert_catalog_matches_store(PLAY_QUEUE)


def test_statistics_are_available_to_optimizer_until_next_write(
    spark, configured, store, capsys
):
    def get_estimated_row_count():
        return optimizer_rows(
            configured({"spark.sql.cbo.enabled": "true"}).table(
                writer.name(ARTIST_GENRES)
            )
        )

    with named(store) as writer:
        for genre in ("rock", "pop"):
            writer.append(
                ARTIST_GENRES,
                make_table_df(
                    spark, ARTIST_GENRES, [("a", None, genre), ("b", "B", genre)]
                ),
            )
        files = store.read(ARTIST_GENRES).inputFiles()
        update_statistics(writer, ARTIST_GENRES)
        reopened_store = CatalogStore(spark, store.root, writer.database)
        column_stats = collect_sorted_rows(
            read_catalog_statistics(reopened_store, ARTIST_GENRES),
            "column_name",
            "null_count",
            "distinct_count",
        )
        assert column_stats == [("artist", 2, 1), ("artist_id", 0, 2), ("genre", 0, 2)]
        assert (
            get_estimated_row_count() == 4
            and store.read(ARTIST_GENRES).inputFiles() == files
        )

        writer.append(
            ARTIST_GENRES, make_table_df(spark, ARTIST_GENRES, [("c", "C", "pop")])
        )
        assert get_estimated_row_count() is None
        main(
            [
                "--store",
                store.root,
                "--database",
                writer.database,
                "analyze",
                "artist_genres",
            ]
        )
        assert (
            get_estimated_row_count() == 5
            and "distinct_count" in capsys.readouterr().out
        )
    assert store.read(ARTIST_GENRES).count() == 5


def test_catalog_statistics_match_reference_and_refresh_after_load(
    spark, awkward_archive
):
    stats_df = upkeep.update_optimizer_statistics(spark, awkward_archive)
    stats_before, stats_after = (
        collect_sorted_rows(stats_df.filter(stats_df.phase == phase).drop("phase"))
        for phase in ("before", "after")
    )
    exact_stats = sorted(
        run_reference_sql(audits_sql.TABLE_STATISTICS_SQL, awkward_archive)[1]
    )
    column_types = LISTENING_HISTORY.columns | ARTIST_GENRES.columns
    for (
        before_row,
        after_row,
        (*exact_fields, distinct_count, min_value, max_value),
    ) in zip(stats_before, stats_after, exact_stats, strict=True):
        min_max = (
            (None, None)
            if column_types[before_row[1]] == "string"
            else (min_value, max_value)
        )
        assert before_row == (
            *exact_fields,
            pytest.approx(distinct_count, rel=0.2, abs=3),
            *min_max,
            before_row[2],
        )
        assert after_row[-1] == after_row[2] > before_row[2]


def test_both_ranking_tables_are_stored_in_access_order(spark, awkward_archive):
    positions_df = upkeep.rankings_access_order(spark, awkward_archive)
    assert_matches_sql(
        positions_df.drop("file_number"),
        upkeep_sql.RANKING_POSITIONS_SQL,
        awkward_archive,
    )


def test_compaction_range_partitions_files_by_access_order(spark, store):
    rows = [
        {
            "listener_id": n,
            "time_range": "ab"[n % 2],
            "rank": 1,
            "artist_id": "aZ é"[n % 4],
            "track_id": str(n % 7),
        }
        for n in range(200)
    ]
    store.replace(TOP_TRACKS, make_table_df(spark, TOP_TRACKS, rows))
    compact(store, TOP_TRACKS, file_bytes=store.size(TOP_TRACKS) // 3 + 1)
    stored_rows = collect_sorted_rows(
        read_with_file_positions(store, TOP_TRACKS),
        *TOP_TRACKS.access_order,
        "position",
        "file_number",
    )
    *_, positions, file_numbers = zip(*stored_rows)
    assert (
        positions == tuple(range(1, 201))
        and file_numbers == tuple(sorted(file_numbers))
        and set(file_numbers) == {1, 2, 3}
    )


def test_compaction_sorts_large_ranking_in_multiple_tasks_despite_small_file_size(
    spark, store, tmp_path
):
    id_exprs = ("string(id % 100) as artist_id", "string(id % 700) as track_id")
    export_df = spark.range(1_100_000, numPartitions=1).selectExpr(
        "id as listener_id", "'a' as time_range", "1 rank", *id_exprs
    )
    export_df.write.parquet(f"{tmp_path}/export")
    store.create_from_export(TOP_TRACKS, f"{tmp_path}/export")
    compact(store, TOP_TRACKS)
    rows_per_file = [
        row_count
        for _, row_count in read_with_file_positions(store, TOP_TRACKS)
        .groupBy("file_number")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 1_100_000 and max(rows_per_file) < 1_000_000


@pytest.mark.parametrize("file_rows, files_after", [(150, 2), (10, 3)])
def test_compaction_splits_non_ranking_tables_by_row_count_without_increasing_file_count(
    spark, store, tmp_path, monkeypatch, file_rows, files_after
):
    monkeypatch.setattr(compaction, "FILE_ROWS", file_rows)
    export_df = spark.range(300, numPartitions=3).selectExpr(
        "string(id) as artist_id", "'pop' as genre"
    )
    export_df.write.parquet(f"{tmp_path}/export")
    store.create_from_export(ARTIST_GENRES, f"{tmp_path}/export")
    compact(store, ARTIST_GENRES)
    assert len(store.read(ARTIST_GENRES).inputFiles()) == files_after


def load_three_listeners(spark, store):
    polls_df = make_feed_df(
        spark,
        PLAY_POLLS,
        *(
            make_response(n, n, items=[item(make_timestamp(days=n)), item("n/a")])
            for n in (1, 2, 3)
        ),
    )
    refresh_recent_plays(polls_df, store)
    ingest_history(polls_df, store)
    # Deliberately truncate the JSON to produce malformed lines.
    malformed_lines = [
        (n, "play_polls", json.dumps({"listener_id": n, "items": []})[:-3], "test")
        for n in (1, 2, 3)
    ]
    quarantine_malformed_lines(
        make_df(spark, f"{LINES_SCHEMA}, source string", malformed_lines), store
    )


def find_listener_files(listener_id, store):
    files = (
        file
        for file in Path(store.root).rglob("*.parquet")
        if "forgotten_listeners" not in file.parts
    )
    return [
        file
        for file in files
        if listener_id in pq.ParquetFile(file).read(["listener_id"])[0].to_pylist()
    ]


def requests(spark, *listener_ids):
    return make_df(spark, "listener_id bigint", list(zip(listener_ids)))


def test_interrupted_deletion_resumes_and_listener_is_not_reingested(
    spark, store, monkeypatch
):
    load_three_listeners(spark, store)
    unaffected_files = store.read(
        LISTENING_HISTORY,
        [make_timestamp(days=1).date(), make_timestamp(days=3).date()],
    ).inputFiles()
    assert len(find_listener_files(2, store)) == 4
    with monkeypatch.context() as patch:
        patch.setattr(forgetting, "listener_bucket", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            forget_listeners(requests(spark, 2, 2, None, 99), store)
    assert forget_listeners(requests(spark), store) == []
    load_three_listeners(spark, store)
    assert find_listener_files(2, store) == []
    assert sorted(store.read(LISTENING_HISTORY).inputFiles()) == sorted(
        unaffected_files
    )


def test_directories_from_previous_runs_are_listed_instead_of_deleted(
    spark, store, tmp_path, capsys
):
    store.append(
        LISTENING_HISTORY,
        make_history_df(
            spark, [make_play(1, make_timestamp()), make_play(2, make_timestamp())]
        ),
    )
    requests(spark, 2).write.parquet(f"{tmp_path}/requests")
    main(["--store", store.root, "forget", f"{tmp_path}/requests"])
    assert capsys.readouterr().out.split() == [
        str(file.parent) for file in find_listener_files(2, store)
    ]
    assert collect_sorted_rows(
        Store(spark, store.root).read(LISTENING_HISTORY), "listener_id"
    ) == [(1,)]
