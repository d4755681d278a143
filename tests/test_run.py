import json

import pytest
from pyspark.sql import functions as F

from playledger.__main__ import main
from playledger.model.feeds import FEEDS, TOP_ARTIST_PAGES
from playledger.model.tables import (
    ARTIST_GENRES,
    CURRENT_PLAYBACK,
    TABLE_REFRESH_LOG,
    TABLES,
)
from playledger.plans.history import HistoryLoadResult
from playledger.plans.landed import MALFORMED_LINES
from playledger.plans.quarantine import count_rejected_records
from playledger.plans.run import run
from playledger.sources.store import Store
from playledger.streaming.landed import run_new_files
from tests.builders import (
    make_timestamp,
    make_feed_df,
    iso,
    item,
    make_tags_response,
    make_response,
    track,
)
from tests.compare import collect_sorted_rows

FIRST_PAGE = {"time_range": "short_term", "page_offset": 0}
RESPONSES = {
    "play_polls": [make_response(1, items=[item(make_timestamp(), "t", "played")])],
    "artist_tags": [
        make_tags_response(2, "PLAYED", "rock"),
        make_tags_response(3, "RANKED", "pop"),
    ],
    "top_track_pages": [make_response(4, items=[track("t", "ranked")], **FIRST_PAGE)],
    "top_artist_pages": [
        make_response(5, items=[{"id": "ranked", "name": "RANKED"}], **FIRST_PAGE)
    ],
    "playback_polls": [make_response(6, item=track("t"))],
    "queue_polls": [make_response(7, queue=[track("t")])],
    "device_polls": [make_response(8, devices=[{"name": "TV"}])],
}
RUN_TIME = make_timestamp(days=1)


@pytest.fixture
def feeds(spark):
    return {feed: make_feed_df(spark, feed, *RESPONSES[feed.name]) for feed in FEEDS}


def list_existing_tables(store):
    return [table.name for table in TABLES if store.exists(table)]


def collect_tables(store):
    return {table.name: collect_sorted_rows(store.read(table)) for table in TABLES}


def test_full_and_replay_are_mutually_exclusive(store):
    with pytest.raises(ValueError, match="choose one"):
        run({}, store, RUN_TIME, full=True, replay=True)


def test_default_run_skips_rankings_and_is_idempotent_on_rerun_or_replay(feeds, store):
    report = run(feeds, store, RUN_TIME)
    assert (report.history, report.genres_added) == (HistoryLoadResult(1, 1, 1), 1)
    assert (
        report.finished == list_existing_tables(store)
        and "top_tracks" not in report.finished
        and len(report.finished) == 6
    )
    first_run_tables = collect_tables(store)
    assert run(feeds, store, RUN_TIME).genres_added == 0
    assert run({}, store, RUN_TIME, replay=True).history == HistoryLoadResult(1, 0, 1)
    assert collect_tables(store) == first_run_tables


def test_invalid_responses_are_quarantined_without_blocking_other_listeners(
    spark, feeds, store
):
    invalid_responses = {
        "play_polls": make_response(11, 2, items=[item("n/a")]),
        "top_track_pages": make_response(
            12, 2, items=[track(None, "x"), track("t", "x")], **FIRST_PAGE
        ),
        "device_polls": make_response(13, 2, devices=[{"name": "TV"}] * 2),
    }
    mixed_feeds = {
        feed: feeds[feed].union(make_feed_df(spark, feed, invalid_responses[feed.name]))
        for feed in FEEDS
        if feed.name in invalid_responses
    }
    run(feeds | mixed_feeds, store, RUN_TIME, full=True)
    assert [len(rows) for rows in collect_tables(store).values()] == [1] * 8 + [2]
    assert collect_sorted_rows(count_rejected_records(store)) == [
        ("available_devices", "key: unique", 1),
        ("listening_history", "played_at_utc: not_null", 1),
        ("top_tracks", "track_id: not_null", 2),
    ]


def test_failed_run_preserves_completed_stages_and_next_run_recovers(
    spark, feeds, store
):
    failing_df = feeds[TOP_ARTIST_PAGES].filter(F.raise_error("rate limited").isNull())
    with pytest.raises(Exception, match="rate limited"):
        run(feeds | {TOP_ARTIST_PAGES: failing_df}, store, make_timestamp())
    completed_tables = [
        "recently_played",
        "listening_history",
        "artist_genres",
        "top_tracks",
        "table_refresh_log",
    ]
    assert list_existing_tables(store) == completed_tables
    assert collect_sorted_rows(store.read(ARTIST_GENRES), "artist_id") == [("played",)]

    assert (
        run(feeds, Store(spark, store.root), make_timestamp(10)).history.new_plays == 0
    )
    assert collect_sorted_rows(store.read(ARTIST_GENRES), "artist_id") == [
        ("played",),
        ("ranked",),
    ]
    assert collect_sorted_rows(store.read(TABLE_REFRESH_LOG)) == [
        ("top_artists", make_timestamp(10)),
        ("top_tracks", make_timestamp(10)),
    ]
    assert all(collect_tables(store).values())


def write_landing_files(landing_dir, filename, responses_by_kind):
    for kind, responses in responses_by_kind.items():
        (landing_dir / f"kind={kind}").mkdir(parents=True, exist_ok=True)
        (landing_dir / f"kind={kind}" / filename).write_text(
            "\n".join(json.dumps(response, default=iso) for response in responses)
        )


def test_incremental_runs_process_each_file_once(store, tmp_path):
    def run_incremental_load():
        reports = run_new_files(
            str(tmp_path / "landing"), store, str(tmp_path / "checkpoint"), RUN_TIME
        )
        return [report.history for report in reports]

    write_landing_files(tmp_path / "landing", "1.jsonl", RESPONSES)
    assert run_incremental_load() == [HistoryLoadResult(1, 1, 1)]
    assert run_incremental_load() == []
    write_landing_files(
        tmp_path / "landing",
        "2.jsonl",
        {"play_polls": [make_response(20, items=[item(make_timestamp(5))]), {}]},
    )
    assert run_incremental_load() == [HistoryLoadResult(1, 1, 2)]
    assert store.read(CURRENT_PLAYBACK).count() == 1
    assert collect_sorted_rows(store.read(MALFORMED_LINES), "line_id", "status") == [
        (2, "invalid")
    ]


def test_cli_end_to_end_from_raw_files_to_query(store, tmp_path, capsys):
    write_landing_files(tmp_path / "landing", "1.jsonl", RESPONSES)
    # Synthetic invalid record that a permissive parser would misread as a newer, idle playback state.
    invalid_body = json.dumps(make_response(9, item="unavailable"), default=iso)
    (tmp_path / "landing" / "kind=playback_polls" / "2.jsonl").write_text(invalid_body)

    def run_cli(*args):
        main(["--store", store.root, *args])
        return capsys.readouterr().out

    assert "new_plays=1" in run_cli(
        "run", "--landing", str(tmp_path / "landing"), "--as-of", "2024-04-02", "--full"
    )
    assert len(list_existing_tables(store)) == len(TABLES)
    assert store.read(CURRENT_PLAYBACK).count() == 1 and collect_sorted_rows(
        store.read(MALFORMED_LINES), "body"
    ) == [(invalid_body,)]
    run_cli("compact", "listening_history", "--since", "2024-04-01")
    assert "2024-04-01" in run_cli("superseded", "listening_history", "--keep", "1")
    assert "rock" in run_cli(
        "sql",
        "SELECT genre FROM listening_history JOIN artist_genres USING (artist_id)",
    )
    assert "invalid" in run_cli("sql", "SELECT status FROM damaged_lines")
