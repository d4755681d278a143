from datetime import datetime, timedelta, timezone

import pytest

from playledger.model.feeds import TOP_ARTIST_PAGES, TOP_TRACK_PAGES
from playledger.model.tables import TABLE_REFRESH_LOG, TOP_ARTISTS, TOP_TRACKS
from playledger.plans.player import DEVICES, PLAYBACK, QUEUE, refresh_snapshot
from playledger.plans.quarantine import rejects_of
from playledger.plans.rankings import (
    ARTIST_RANKING,
    TRACK_RANKING,
    log_refresh,
    is_ranking_refresh_due,
    refresh_ranking,
)
from tests.builders import (
    make_timestamp,
    make_feed_df,
    make_response,
    make_table_df,
    track,
)
from tests.compare import collect_sorted_rows


def page(response_id, listener_id, offset, *ids):
    items = [track(entry_id, "artist") for entry_id in ids]
    return make_response(
        response_id,
        listener_id,
        time_range="short_term",
        page_offset=offset,
        items=items,
    )


def refresh(store, snapshot, *responses):
    refresh_snapshot(
        snapshot, make_feed_df(store.spark, snapshot.feed, *responses), store
    )
    return store.read(snapshot.table)


def devices(*names):
    return [{"name": name} for name in names]


@pytest.mark.parametrize(
    "as_of, full, due",
    [
        (make_timestamp(seconds=-1), False, False),
        (make_timestamp(), False, True),
        (make_timestamp(seconds=-1), True, True),
        (datetime(2024, 4, 1, 1, tzinfo=timezone(timedelta(hours=2))), False, False),
    ],
)
def test_ranking_refresh_is_due_on_utc_mondays_or_when_forced(as_of, full, due):
    assert is_ranking_refresh_due(as_of, full) is due


def test_ranks_preserve_gaps_from_short_pages_and_stop_at_max_rank(spark, store):
    pages = [
        page(1, 1, 0, "outdated"),
        page(2, 1, 0, "a", "b"),
        page(3, 1, 50, "c"),
        page(4, 1, 499, "d", None),
    ]
    refresh_ranking(
        TRACK_RANKING,
        make_feed_df(spark, TOP_TRACK_PAGES, *pages),
        make_timestamp(),
        store,
    )
    assert collect_sorted_rows(store.read(TOP_TRACKS), "rank", "track_id") == [
        (1, "a"),
        (2, "b"),
        (51, "c"),
        (500, "d"),
    ]


def test_ranking_is_replaced_atomically_per_listener(spark, store):
    store.append(
        TOP_ARTISTS,
        make_table_df(
            spark, TOP_ARTISTS, [(n, "long_term", 7, None, "old") for n in range(1, 6)]
        ),
    )
    valid = page(1, 1, 0, "new")
    null_id = page(2, 2, 0, "new", None)
    empty = page(3, 3, 0)
    overlapping = [page(4, 4, 0, "x", "y"), page(5, 4, 1, "z")]
    pages = make_feed_df(spark, TOP_ARTIST_PAGES, valid, null_id, empty, *overlapping)
    refresh_ranking(ARTIST_RANKING, pages, make_timestamp(), store)
    expected = [(1, "new"), *((n, "old") for n in range(2, 6))]
    assert (
        collect_sorted_rows(store.read(TOP_ARTISTS), "listener_id", "artist_id")
        == expected
    )
    reason_counts = store.read(rejects_of(TOP_ARTISTS)).groupBy("reason").count()
    assert collect_sorted_rows(reason_counts) == [
        ("artist_id: not_null", 2),
        ("key: unique", 3),
    ]


def test_refresh_log_keeps_one_row_per_table(store):
    for table, as_of in [
        (TOP_TRACKS, make_timestamp(5)),
        (TOP_ARTISTS, make_timestamp(5)),
        (TOP_TRACKS, make_timestamp(2, microseconds=1999)),
    ]:
        log_refresh(store, table, as_of)
    assert collect_sorted_rows(store.read(TABLE_REFRESH_LOG)) == [
        ("top_artists", make_timestamp(5)),
        ("top_tracks", make_timestamp(2, milliseconds=1)),
    ]


def test_playback_refresh_clears_idle_players_and_keeps_paused_players(store):
    refresh(
        store,
        PLAYBACK,
        *(make_response(n, n, item=track("old"), is_playing=True) for n in (1, 2, 3))
    )
    active_then_idle = [
        make_response(4, 1, item=track("new")),
        make_response(5, 1, fetched_at=make_timestamp(4), device={"id": "d"}),
    ]
    snapshot_df = refresh(
        store,
        PLAYBACK,
        *active_then_idle,
        make_response(6, 2, item=track("new"), is_playing=False)
    )
    assert collect_sorted_rows(
        snapshot_df, "listener_id", "track_id", "is_playing"
    ) == [(2, "new", False), (3, "old", True)]
    cleared_df = refresh(store, PLAYBACK, make_response(7, 2), make_response(8, 3))
    assert (
        cleared_df.isEmpty()
        and cleared_df.dtypes == snapshot_df.dtypes
        and store.exists(PLAYBACK.table)
    )


def test_queue_is_fully_replaced_and_cleared_when_empty(store):
    refresh(
        store,
        QUEUE,
        *(make_response(n, n, queue=[track("a"), None, track("a")]) for n in (1, 2, 3))
    )
    snapshot_df = refresh(
        store,
        QUEUE,
        make_response(4, 1, queue=[]),
        make_response(5, 2, queue=[track("b")]),
    )
    expected = [(2, 1, "b"), (3, 1, "a"), (3, 2, None), (3, 3, "a")]
    assert (
        collect_sorted_rows(snapshot_df, "listener_id", "queue_position", "track_id")
        == expected
    )


def test_empty_or_invalid_device_list_preserves_existing_devices(store):
    refresh(
        store,
        DEVICES,
        *(make_response(n, n, devices=devices("Old")) for n in range(1, 6))
    )
    device_lists = [
        [],
        devices("TV", "TV"),
        devices("TV", None),
        devices("d" * 101),
        devices("TV", "tv"),
    ]
    snapshot_df = refresh(
        store,
        DEVICES,
        *(
            make_response(10 + n, n, devices=device_list)
            for n, device_list in enumerate(device_lists, start=1)
        )
    )
    assert collect_sorted_rows(snapshot_df, "listener_id", "device_name") == [
        *((n, "Old") for n in range(1, 5)),
        (5, "TV"),
        (5, "tv"),
    ]
    assert store.read(rejects_of(DEVICES.table)).count() == 3
