import threading
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playledger.model.tables import (
    ARTIST_GENRES,
    LISTENING_HISTORY,
    PLAY_QUEUE,
    TABLE_REFRESH_LOG,
    TABLES,
)
from playledger.operators.constraints import ConstraintViolation, conform_schema
from playledger.plans.adoption import adopt_export
from playledger.plans.compaction import (
    compact,
    compact_and_report,
    require_same_rows,
    list_superseded_folders,
)
from playledger.plans.merging import append_unseen
from playledger.plans.parallel import run_in_parallel
from playledger.sources.files import HadoopFileSystem
from playledger.sources.store import Store
from tests.builders import (
    make_timestamp,
    make_df,
    make_history_df,
    make_play,
    make_table_df,
    write_archive,
)
from tests.compare import collect_sorted_rows

ROCK, POP = ("a", "A", "rock"), ("b", "B", "pop")


def genres(spark, *rows):
    return make_table_df(spark, ARTIST_GENRES, list(rows))


def list_load_folders(store, table):
    return sorted(Path(store.root, table.name).glob("load=*"))


def test_missing_tables_register_as_empty_views_with_declared_schema(spark, store):
    store.register_views()
    for table in TABLES:
        assert spark.table(table.name).dtypes == list(table.columns.items())
        assert spark.table(table.name).isEmpty() and not store.exists(table)


def test_create_if_absent_preserves_existing_table(spark, store):
    store.append(ARTIST_GENRES, genres(spark, ROCK))
    store.create_if_absent(ARTIST_GENRES)
    assert collect_sorted_rows(Store(spark, store.root).read(ARTIST_GENRES)) == [ROCK]


def test_replace_from_same_table_preserves_snapshot_isolation(spark, store):
    store.append(ARTIST_GENRES, genres(spark, ROCK, POP))
    original_df = store.read(ARTIST_GENRES)
    assert store.replace(ARTIST_GENRES, original_df.filter("genre = 'pop'")) == 1
    assert collect_sorted_rows(store.read(ARTIST_GENRES)) == [POP]
    assert collect_sorted_rows(original_df) == [ROCK, POP]


@pytest.mark.parametrize(
    "rows, rule",
    [
        ([POP, ("b", "Renamed", "pop")], "key: unique"),
        ([POP, (None, "C", "pop")], "artist_id: not_null"),
        ([POP, ("c", "C", "🎧" * 256)], "genre: max_length"),
    ],
)
def test_constraint_violation_rolls_back_write(spark, store, rows, rule):
    valid_row = ("a", "A", "🎧" * 255)
    store.append(ARTIST_GENRES, genres(spark, valid_row))
    for write in (store.append, store.replace):
        with pytest.raises(ConstraintViolation, match=rule):
            write(ARTIST_GENRES, genres(spark, *rows))
    assert collect_sorted_rows(store.read(ARTIST_GENRES)) == [valid_row]
    assert len(list_load_folders(store, ARTIST_GENRES)) == 1


def test_failed_write_leaves_table_unchanged(spark, store):
    store.append(ARTIST_GENRES, genres(spark, ROCK))
    failing_df = store.read(ARTIST_GENRES).withColumn(
        "artist", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        store.replace(ARTIST_GENRES, failing_df)
    assert collect_sorted_rows(store.read(ARTIST_GENRES)) == [ROCK]


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    conflicting_store = store.after(
        lambda: store.append(ARTIST_GENRES, genres(spark, ROCK))
    )
    with pytest.raises(FileExistsError):
        conflicting_store.replace(ARTIST_GENRES, genres(spark, POP))
    assert collect_sorted_rows(store.read(ARTIST_GENRES)) == [ROCK]


def test_append_without_new_rows_is_noop(spark, store):
    assert append_unseen(genres(spark, ROCK), ARTIST_GENRES, store) == 1
    version = store.version(ARTIST_GENRES)
    assert append_unseen(genres(spark, ROCK), ARTIST_GENRES, store) == 0
    assert (
        store.version(ARTIST_GENRES) == version
        and len(list_load_folders(store, ARTIST_GENRES)) == 1
    )


def test_read_and_replace_access_only_selected_date_partitions(spark, store):
    store.append(
        LISTENING_HISTORY,
        make_history_df(
            spark, [make_play(1, make_timestamp(days=day)) for day in range(3)]
        ),
    )
    second_day = date(2024, 4, 2)
    third_day = date(2024, 4, 3)
    assert len(store.read(LISTENING_HISTORY, [second_day]).inputFiles()) == 1
    store.replace(
        LISTENING_HISTORY,
        make_history_df(spark, [make_play(2, make_timestamp(days=1))]),
        [second_day, third_day],
    )
    assert collect_sorted_rows(
        store.read(LISTENING_HISTORY), "listener_id", "played_at_utc"
    ) == [(1, make_timestamp()), (2, make_timestamp(days=1))]
    assert [
        folder[-10:] for folder in list_superseded_folders(store, LISTENING_HISTORY, 1)
    ] == ["2024-04-02", "2024-04-03"]
    assert list_superseded_folders(store, LISTENING_HISTORY, 2) == []
    assert store.count(LISTENING_HISTORY) == 2


def test_export_is_read_in_place_and_never_modified(spark, store, tmp_path):
    write_archive(
        tmp_path,
        {"listening_history": [make_play(1, make_timestamp(), duration_ms=90_000)]},
    )
    export_path = tmp_path / "listening_history.parquet"
    original_bytes = export_path.read_bytes()
    adopt_export(store, LISTENING_HISTORY, str(export_path))
    assert (
        append_unseen(
            make_history_df(
                spark, [make_play(1, make_timestamp()), make_play(1, make_timestamp(5))]
            ),
            LISTENING_HISTORY,
            store,
        )
        == 1
    )
    with pytest.raises(ValueError, match="compact it first"):
        compact(store, LISTENING_HISTORY, [date(2024, 4, 1)])
    compact(store, LISTENING_HISTORY)
    assert collect_sorted_rows(
        store.read(LISTENING_HISTORY), "played_at_utc", "duration_min"
    ) == [(make_timestamp(), 1.5), (make_timestamp(5), None)]
    assert store.version(LISTENING_HISTORY).rows == 2
    assert (
        export_path.read_bytes() == original_bytes
        and store.version(LISTENING_HISTORY).export is None
    )


def test_export_with_constraint_violations_is_rejected(store, tmp_path):
    rows = [{"artist_id": "a", "genre": "rock"}] * 2 + [{"artist_id": "i" * 101}]
    export_path = (
        f"{write_archive(tmp_path, {'artist_genres': rows})}/artist_genres.parquet"
    )
    with pytest.raises(
        ConstraintViolation, match="artist_id: max_length.*genre: not_null.*key: unique"
    ):
        adopt_export(store, ARTIST_GENRES, export_path)
    assert not store.exists(ARTIST_GENRES)


def test_compaction_preserves_rows_and_writes_one_sorted_file_per_partition(
    spark, store
):
    for load in range(3):
        plays = [
            make_play(
                load,
                make_timestamp(7 * number % 50, days=number % 2),
                artist_id=f"a{load}",
            )
            for number in range(20)
        ]
        store.append(LISTENING_HISTORY, make_history_df(spark, plays))
        store.append(
            ARTIST_GENRES,
            genres(spark, *((artist, None, f"g{2 - load}") for artist in "zam")),
        )
    rows_before = collect_sorted_rows(store.read(LISTENING_HISTORY))

    assert collect_sorted_rows(
        compact_and_report(store, [LISTENING_HISTORY, ARTIST_GENRES])
    ) == [
        ("artist_genres", None, 9, 3, 3, 1),
        ("listening_history", date(2024, 4, 1), 30, 3, 3, 1),
        ("listening_history", date(2024, 4, 2), 30, 3, 3, 1),
    ]
    assert collect_sorted_rows(store.read(LISTENING_HISTORY)) == rows_before
    assert store.read_appended(LISTENING_HISTORY, after=3).isEmpty()
    for table, sort_order in [
        (LISTENING_HISTORY, [("played_at_utc", "descending")]),
        (ARTIST_GENRES, [("artist_id", "ascending"), ("genre", "ascending")]),
    ]:
        for file in store.read(table).inputFiles():
            arrow_table = pq.ParquetFile(file.removeprefix("file://")).read()
            assert arrow_table == arrow_table.sort_by(sort_order)


@pytest.mark.parametrize("file_bytes, files_after", [(1000, 3), (2**27, 1)])
def test_compaction_never_increases_file_count_of_large_table_or_partition(
    configured, tmp_path, file_bytes, files_after
):
    spark = configured(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
        }
    )
    store = Store(spark, str(tmp_path / "store"))
    ids_df = spark.range(500_000, numPartitions=3)
    large_tables = {
        ARTIST_GENRES: ids_df.selectExpr(
            "md5(string(id)) as artist_id", "'pop' as genre"
        ),
        LISTENING_HISTORY: ids_df.selectExpr(
            "id as listener_id", "timestamp_millis(id) as played_at_utc"
        ),
    }
    for table, df in large_tables.items():
        df.write.parquet(f"{tmp_path}/{table.name}")
        store.create_from_export(table, f"{tmp_path}/{table.name}")
        compact(store, table, file_bytes=file_bytes)
        assert len(store.read(table).inputFiles()) == files_after


def test_current_version_lookup_uses_few_existence_checks(spark, store, monkeypatch):
    store.create_if_absent(ARTIST_GENRES)
    for number in range(2, 3001):
        Path(store.path(ARTIST_GENRES, f"_versions/{number:010d}.json")).write_text(
            f'{{"number": {number}}}'
        )
    checked_paths = []
    original_exists = HadoopFileSystem.exists
    monkeypatch.setattr(
        HadoopFileSystem,
        "exists",
        lambda fs, path: checked_paths.append(path) or original_exists(fs, path),
    )
    assert (
        Store(spark, store.root).version(ARTIST_GENRES).number == 3000
        and 0 < len(checked_paths) < 60
    )


def test_rewrite_is_not_committed_when_validation_fails(spark, store):
    store.append(ARTIST_GENRES, genres(spark, ("a", None, "rock")))
    swapped_columns_df = genres(spark, ("a", "rock", None))
    with pytest.raises(RuntimeError, match="differ"):
        store.rewrite(
            ARTIST_GENRES, lambda old, new: require_same_rows(old, swapped_columns_df)
        )
    assert (
        store.version(ARTIST_GENRES).number == 1
        and len(list_load_folders(store, ARTIST_GENRES)) == 1
    )


def test_conform_schema_casts_and_reorders_columns_and_truncates_timestamps(spark):
    raw_df = make_df(
        spark,
        "extra int, refreshed_at_utc string, table_name int",
        [(0, "2024-04-01T00:00:00.001999Z", 7)],
    )
    assert collect_sorted_rows(conform_schema(raw_df, TABLE_REFRESH_LOG)) == [
        ("7", make_timestamp(milliseconds=1))
    ]


def test_parallel_job_discards_staged_write_when_preceding_job_fails(spark, store):
    staged = threading.Event()

    def fail_after_next_job_is_staged(_):
        assert staged.wait(120)
        raise RuntimeError("rate limited")

    def add_genre(job_store):
        job_store.append(ARTIST_GENRES, genres(spark, ROCK))

    def fill_queue(job_store):
        store.after(staged.set).after(job_store.settled).append(
            PLAY_QUEUE, make_table_df(spark, PLAY_QUEUE, [(1, 1)])
        )

    with pytest.raises(RuntimeError, match="rate limited"):
        run_in_parallel(store, add_genre, fail_after_next_job_is_staged, fill_queue)
    assert collect_sorted_rows(store.read(ARTIST_GENRES)) == [ROCK]
    assert not store.exists(PLAY_QUEUE) and not list_load_folders(store, PLAY_QUEUE)
