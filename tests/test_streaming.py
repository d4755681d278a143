"""Streams must converge to the same tables regardless of arrival order, batching, duplicates and failures."""

import json
import re
from functools import partial
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playledger.model.feeds import (
    ARTIST_TAGS,
    PLAY_POLLS,
    PLAYBACK_POLLS,
    TOP_ARTIST_PAGES,
    TOP_TRACK_PAGES,
)
from playledger.model.tables import (
    ARTIST_GENRES,
    LISTENING_HISTORY,
    TABLE_REFRESH_LOG,
    TOP_ARTISTS,
)
from playledger.operators.refreshes import TIME_RANGES
from playledger.plans.compaction import compact
from playledger.plans.landed import MALFORMED_LINES
from playledger.plans.player import DEVICES, PLAYBACK
from playledger.plans.quarantine import rejects_of
from playledger.plans.rankings import ARTIST_RANKING
from playledger.queries import streams, streams_sql
from playledger.sources.archive import read_feed
from playledger.sources.store import Store
from playledger.streaming import history, hourly, player, rankings, sessions, trending
from playledger.streaming.batches import read_feed_stream
from playledger.streaming.landed import stream_landed
from playledger.streaming.ledger import DATE_COLUMN
from tests.builders import (
    make_timestamp,
    make_feed_df,
    iso,
    item,
    make_tags_response,
    make_response,
    make_table_df,
    track,
)
from tests.compare import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a helper that appends responses to the source folder, restarts the job and waits for it to finish."""

    def deliver_and_run(job, feed, responses, checkpoint="checkpoint"):
        df = (
            make_feed_df(spark, feed, *responses)
            if isinstance(responses, list)
            else responses
        )
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox")
        stream = read_feed_stream(spark, f"{tmp_path}/inbox", feed)
        job(
            stream, Store(spark, store.root), f"{tmp_path}/{checkpoint}"
        ).awaitTermination()

    return deliver_and_run


def test_history_accepts_late_plays_and_is_idempotent_after_checkpoint_loss(
    deliver, store
):
    deliver(
        history.stream_history,
        PLAY_POLLS,
        [
            make_response(
                1,
                fetched_at=make_timestamp(9),
                items=[item(make_timestamp(), "z"), item("n/a")],
            )
        ],
    )
    deliver(
        history.stream_history,
        PLAY_POLLS,
        [
            make_response(
                2,
                items=[
                    item(make_timestamp(), "a"),
                    item(make_timestamp(days=-400), "old"),
                ],
            )
        ],
    )
    deliver(history.stream_history, PLAY_POLLS, [], checkpoint="lost")
    assert collect_sorted_rows(
        store.read(LISTENING_HISTORY), "played_at_utc", "track_id"
    ) == [(make_timestamp(days=-400), "old"), (make_timestamp(), "z")]
    assert store.read(rejects_of(LISTENING_HISTORY)).count() == 1


@pytest.mark.parametrize(
    "job, table, rows",
    [
        (history.stream_history, LISTENING_HISTORY, 4),
        (sessions.stream_listening_sessions, sessions.SESSIONS, 4),
        (trending.stream_trending_artists, trending.WINDOW_COUNTS, 8),
        (hourly.stream_hourly_listening, hourly.HOURLY_TOTALS, 2),
    ],
    ids=["history", "sessions", "trending", "hourly"],
)
def test_streams_handle_min_and_max_timestamps(deliver, store, job, table, rows):
    items = [
        item(timestamp, "t", "a")
        for timestamp in ("0001-01-01T00:00:00Z", "9999-12-31T23:59:59Z")
    ]
    for listeners in ([1], [1, 2]):
        deliver(
            job,
            PLAY_POLLS,
            [make_response(listener, listener, items=items) for listener in listeners],
        )
    assert store.read(table).count() == rows


def test_history_streams_from_raw_json_files(spark, store, tmp_path):
    folder = tmp_path / "landing" / "kind=play_polls"
    folder.mkdir(parents=True)
    for number in (1, 2):
        line = json.dumps(
            make_response(
                number, items=[item(make_timestamp(number)), item(make_timestamp())]
            ),
            default=iso,
        )
        # Deliberately truncate the second line to produce malformed JSON.
        (folder / f"{number}.jsonl").write_text(f"{line}\n{line[:40]}")
    jobs = {"history": (PLAY_POLLS, history.stream_history)}
    queries = stream_landed(
        str(tmp_path / "landing"),
        jobs,
        store,
        str(tmp_path / "checkpoints"),
        files_per_batch=1,
    )
    for query in queries:
        query.awaitTermination()
    assert queries[0].lastProgress["batchId"] == 1
    assert collect_sorted_rows(store.read(LISTENING_HISTORY), "played_at_utc") == [
        (make_timestamp(),),
        (make_timestamp(1),),
        (make_timestamp(2),),
    ]
    assert (
        collect_sorted_rows(store.read(MALFORMED_LINES), "line_id", "status")
        == [(2, "malformed")] * 2
    )


def test_single_listener_batch_rewrites_only_one_snapshot_file(deliver, store):
    job = partial(player.stream_player_state, PLAYBACK)
    deliver(
        job,
        PLAYBACK_POLLS,
        [make_response(n, n, item=track("old")) for n in range(100)],
    )
    files_before = set(store.read(PLAYBACK.table).inputFiles())
    deliver(job, PLAYBACK_POLLS, [make_response(100, 7, item=track("new"))])
    assert (
        len(files_before) == 8
        and len(files_before - set(store.read(PLAYBACK.table).inputFiles())) == 1
    )
    expected = [(n, "new" if n == 7 else "old") for n in range(100)]
    assert (
        collect_sorted_rows(store.read(PLAYBACK.table), "listener_id", "track_id")
        == expected
    )


@pytest.mark.parametrize(
    "job, feed",
    [
        (hourly.stream_hourly_listening, PLAY_POLLS),
        (sessions.stream_listening_sessions, PLAY_POLLS),
        (trending.stream_trending_artists, PLAY_POLLS),
        (player.stream_device_handoffs, PLAYBACK_POLLS),
    ],
    ids=["hourly", "sessions", "trending", "handoffs"],
)
def test_late_batch_reads_only_nearby_ledger_partitions(
    deliver, monkeypatch, job, feed
):
    def make_poll(response_id, timestamp):
        return make_response(
            response_id,
            1,
            timestamp,
            items=[item(timestamp, "t", "a")],
            item=track("t"),
            device={"id": str(response_id)},
        )

    deliver(
        job,
        feed,
        [make_poll(day, make_timestamp(hours=12, days=day)) for day in range(12)],
    )
    days_read, original_read = [], Store.read

    def spy_read(store, table, parts=None):
        if DATE_COLUMN in table.columns:
            days_read.extend(
                re.findall(
                    r"=2024-04-(\d\d)",
                    " ".join(original_read(store, table, parts).inputFiles()),
                )
            )
        return original_read(store, table, parts)

    monkeypatch.setattr(Store, "read", spy_read)
    deliver(job, feed, [make_poll(20, make_timestamp(10, hours=12, days=3))])
    assert "04" in days_read and set(days_read) <= {"03", "04"}


def test_late_play_extends_multi_day_session(deliver, store):
    job = sessions.stream_listening_sessions
    play_times = [make_timestamp(minute) for minute in range(600, 6 * 1440, 30)]
    deliver(
        job,
        PLAY_POLLS,
        [make_response(1, items=[item(timestamp) for timestamp in play_times])],
    )
    deliver(job, PLAY_POLLS, [make_response(2, items=[item(make_timestamp(580))])])
    assert collect_sorted_rows(store.read(sessions.SESSIONS).drop(DATE_COLUMN)) == [
        (1, make_timestamp(580), play_times[-1], len(play_times) + 1)
    ]


def test_ranking_updates_when_late_pages_complete_then_invalidate_refresh(
    spark, deliver, store, tmp_path
):
    def start_ranking_stream(artist_pages, job_store, checkpoint):
        track_pages = read_feed_stream(spark, f"{tmp_path}/none/*", TOP_TRACK_PAGES)
        feeds = {TOP_ARTIST_PAGES: artist_pages, TOP_TRACK_PAGES: track_pages}
        return rankings.stream_ranking_refresh(feeds, job_store, checkpoint)

    def deliver_and_read_ranking(*pages):
        deliver(start_ranking_stream, TOP_ARTIST_PAGES, list(pages))
        return collect_sorted_rows(
            rankings.read_streamed_ranking(ARTIST_RANKING, store),
            "artist_id",
            "refresh_started_at",
        )

    def make_refresh_pages(first_id, artist_id):
        numbered_page_keys = enumerate(
            product(TIME_RANGES, range(0, 200, 50)), first_id
        )
        pages = [
            make_response(n, time_range=time_range, page_offset=offset, items=[])
            for n, (time_range, offset) in numbered_page_keys
        ]
        return [pages[0] | {"items": [{"id": artist_id}]}, *pages[1:]]

    store.append(
        TOP_ARTISTS,
        make_table_df(spark, TOP_ARTISTS, [(1, "long_term", 7, None, "old")]),
    )
    *initial_pages, last_page = make_refresh_pages(100, "new")
    assert deliver_and_read_ranking(*initial_pages, *make_refresh_pages(200, None)) == [
        ("old", None)
    ]
    assert deliver_and_read_ranking(last_page) == [("new", make_timestamp(100))]
    assert collect_sorted_rows(store.read(TABLE_REFRESH_LOG)) == [
        ("top_artists", make_timestamp(111))
    ]
    assert deliver_and_read_ranking(
        last_page | {"response_id": 300, "items": None}
    ) == [("old", None)]
    assert collect_sorted_rows(store.read(rejects_of(TOP_ARTISTS)), "reason") == [
        ("artist_id: not_null",)
    ]


def test_late_poll_does_not_restore_cleared_playback_state(deliver, store):
    job = partial(player.stream_player_state, PLAYBACK)
    deliver(
        job,
        PLAYBACK_POLLS,
        [
            make_response(1, item=track("a")),
            make_response(2, 2, item=track("a")),
            make_response(9),
        ],
    )
    deliver(
        job,
        PLAYBACK_POLLS,
        [
            make_response(10, n, fetched_at=make_timestamp(1), item=track("late"))
            for n in (1, 2)
        ],
    )
    assert collect_sorted_rows(
        store.read(PLAYBACK.table), "listener_id", "track_id"
    ) == [(2, "a")]


def test_late_device_list_is_applied_when_all_newer_lists_are_empty_or_invalid(
    deliver, store
):
    job = partial(player.stream_player_state, DEVICES)
    unusable_responses = [
        make_response(8, devices=[]),
        make_response(9, devices=[None]),
    ]
    deliver(
        job,
        DEVICES.feed,
        [make_response(1, devices=[{"name": "Old"}]), *unusable_responses],
    )
    deliver(
        job,
        DEVICES.feed,
        [make_response(10, fetched_at=make_timestamp(5), devices=[{"name": "Late"}])],
    )
    assert collect_sorted_rows(store.read(DEVICES.table), "device_name") == [("Late",)]
    assert store.read(rejects_of(DEVICES.table)).count() == 1


def test_genre_enrichment_tags_second_artist_name_after_restart(spark, deliver, store):
    def make_play_polls(name):
        items = [
            item(None, artists=[{"id": artist_id, "name": name}])
            for artist_id in ("new", "settled")
        ]
        return [make_response(1, items=items)]

    store.append(
        ARTIST_GENRES,
        make_table_df(spark, ARTIST_GENRES, [("settled", "S", "unknown")]),
    )
    tag_responses = make_feed_df(
        spark,
        ARTIST_TAGS,
        make_tags_response(1, "First", "rock"),
        make_tags_response(2, "Second", "Rock", "pop"),
    )
    for name in ("First", "Second"):
        deliver(
            partial(history.stream_genre_enrichment, tag_responses),
            PLAY_POLLS,
            make_play_polls(name),
        )
    expected = [("new", "pop"), ("new", "rock"), ("settled", "unknown")]
    assert (
        collect_sorted_rows(store.read(ARTIST_GENRES), "artist_id", "genre") == expected
    )


@pytest.mark.parametrize("archive", ["small_archive", "awkward_archive"])
def test_streamed_genre_keys_match_reference_sql(request, spark, archive):
    archive = request.getfixturevalue(archive)
    added_genres = streams.stream_genre_enrichment(spark, archive)
    assert_matches_sql(
        added_genres.drop("artist"), streams_sql.STREAMED_GENRE_KEYS_SQL, archive
    )


def test_late_play_merges_sessions_across_week_boundary(deliver, store):
    job = sessions.stream_listening_sessions
    deliver(
        job,
        PLAY_POLLS,
        [
            make_response(
                1,
                items=[
                    item(make_timestamp(days=-30)),
                    item(make_timestamp(-30)),
                    item(make_timestamp(30)),
                ],
            )
        ],
    )
    deliver(
        job,
        PLAY_POLLS,
        [make_response(2, items=[item(make_timestamp()), item(make_timestamp(30))])],
    )
    expected = [
        (1, make_timestamp(days=-30), make_timestamp(days=-30), 1),
        (1, make_timestamp(-30), make_timestamp(30), 3),
    ]
    assert (
        collect_sorted_rows(store.read(sessions.SESSIONS).drop(DATE_COLUMN)) == expected
    )


def test_new_plays_rewrite_only_affected_date_partitions(deliver, store):
    def deliver_and_list_folders(*play_times):
        deliver(
            sessions.stream_listening_sessions,
            PLAY_POLLS,
            [make_response(1, items=[item(timestamp) for timestamp in play_times])],
        )
        return set(store.version(sessions.SESSIONS).folders)

    folders_before = deliver_and_list_folders(
        make_timestamp(10, weeks=-9), make_timestamp(weeks=-5), make_timestamp(-10)
    )
    folders_after = deliver_and_list_folders(
        make_timestamp(-10, weeks=-9), make_timestamp(10)
    )
    assert [folder[-10:] for folder in folders_before & folders_after] == [
        str(make_timestamp(weeks=-5).date())
    ]
    assert collect_sorted_rows(
        store.read(sessions.SESSIONS), "session_start", "plays"
    ) == [
        (make_timestamp(-10, weeks=-9), 2),
        (make_timestamp(weeks=-5), 1),
        (make_timestamp(-10), 2),
    ]


def test_late_poll_retracts_handoff_in_following_week(deliver, store):
    def make_playback_poll(response_id, minute, device_id):
        return make_response(
            response_id,
            fetched_at=make_timestamp(minute),
            item=track("t"),
            device={"id": device_id},
        )

    deliver(
        player.stream_device_handoffs,
        PLAYBACK_POLLS,
        [make_playback_poll(1, -20, "phone"), make_playback_poll(2, 5, "tv")],
    )
    assert collect_sorted_rows(store.read(player.DEVICE_HANDOFFS), "response_id") == [
        (2,)
    ]
    deliver(
        player.stream_device_handoffs,
        PLAYBACK_POLLS,
        [make_playback_poll(3, -10, "tv")],
    )
    assert collect_sorted_rows(store.read(player.DEVICE_HANDOFFS), "response_id") == [
        (3,)
    ]


def test_totals_count_plays_exactly_once_after_partial_failure_and_ledger_compaction(
    deliver, store, monkeypatch
):
    job = hourly.stream_hourly_listening
    deliver(
        job,
        PLAY_POLLS,
        [
            make_response(
                1,
                items=[
                    item(make_timestamp(1), duration_ms=60_000),
                    item(make_timestamp(2)),
                ],
            )
        ],
    )
    with monkeypatch.context() as patched:
        patched.setattr(hourly, "absorb", lambda *_: 1 / 0)
        with pytest.raises(StreamingQueryException):
            deliver(
                job,
                PLAY_POLLS,
                [
                    make_response(
                        2,
                        items=[
                            item(make_timestamp(minute), duration_ms=120_000)
                            for minute in (0, 1)
                        ],
                    )
                ],
            )
    assert collect_sorted_rows(hourly.hourly_listening(store)) == [
        (make_timestamp(), 2, 1, 1.0)
    ]
    compact(store, hourly.COUNTED_PLAYS)
    deliver(job, PLAY_POLLS, [])
    assert collect_sorted_rows(hourly.hourly_listening(store)) == [
        (make_timestamp(), 3, 1, 4.0)
    ]


@pytest.mark.parametrize(
    "job, feed, result, sql",
    [
        (
            hourly.stream_hourly_listening,
            PLAY_POLLS,
            hourly.hourly_listening,
            streams_sql.STREAM_HOURLY_LISTENING_SQL,
        ),
        (
            trending.stream_trending_artists,
            PLAY_POLLS,
            trending.trending_artists,
            streams_sql.STREAM_TRENDING_ARTISTS_SQL,
        ),
        (
            sessions.stream_listening_sessions,
            PLAY_POLLS,
            lambda store: store.read(sessions.SESSIONS).drop(DATE_COLUMN),
            streams_sql.STREAM_LISTENING_SESSIONS_SQL,
        ),
        (
            player.stream_device_handoffs,
            PLAYBACK_POLLS,
            lambda store: store.read(player.DEVICE_HANDOFFS).drop(DATE_COLUMN),
            streams_sql.STREAM_DEVICE_HANDOFFS_SQL,
        ),
    ],
    ids=["hourly", "trending", "sessions", "handoffs"],
)
def test_out_of_order_delivery_matches_batch_result(
    spark, deliver, store, awkward_archive, job, feed, result, sql
):
    responses = read_feed(spark, awkward_archive, feed)
    for buckets in ([0], [0, 1, 2], [3, 4, 5, 6], [7, 1]):
        deliver(
            job,
            feed,
            responses.filter(F.pmod(F.hash("response_id"), F.lit(8)).isin(buckets)),
        )
    assert_matches_sql(result(store), sql, awkward_archive)
