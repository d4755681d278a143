import json
import re

import pytest

from playledger.model.feeds import PLAY_POLLS
from playledger.model.tables import ARTIST_GENRES, LISTENING_HISTORY, RECENTLY_PLAYED
from playledger.operators.plays import new_plays
from playledger.plans import merging
from playledger.plans.adoption import adopt_export
from playledger.plans.compaction import compact
from playledger.plans.history import (
    HistoryLoadResult,
    ingest_history,
    refresh_recent_plays,
    replay_history,
)
from playledger.plans.quarantine import rejects_of
from playledger.plans.summaries import HISTORY_INDEX, get_history_index
from playledger.sources.store import Store
from tests.builders import (
    make_timestamp,
    make_feed_df,
    make_history_df,
    item,
    make_play,
    make_response,
    write_archive,
)
from tests.compare import collect_sorted_rows


def polls(spark, *responses):
    return make_feed_df(spark, PLAY_POLLS, *responses)


def collect_plays(store, table=LISTENING_HISTORY):
    return collect_sorted_rows(
        store.read(table), "listener_id", "played_at_utc", "track_id"
    )


def test_ingest_deduplicates_plays_across_overlapping_polls(spark, store):
    overlapping_df = polls(
        spark,
        make_response(
            1, items=[item(make_timestamp(-5), "a"), item(make_timestamp(-9), "b")]
        ),
        make_response(
            2,
            items=[
                item(make_timestamp(1), "c"),
                item("2024-04-01T01:55:00.0004+02:00", "a"),
            ],
        ),
        make_response(3, listener_id=2, items=[item(make_timestamp(-5), "d")]),
        make_response(4, items=[]),
        make_response(5),
    )
    assert ingest_history(overlapping_df, store) == HistoryLoadResult(
        batch_plays=4, new_plays=4, history_plays=4
    )
    assert ingest_history(overlapping_df, store) == HistoryLoadResult(
        batch_plays=4, new_plays=0, history_plays=4
    )
    assert collect_plays(store) == [
        (1, make_timestamp(-9), "b"),
        (1, make_timestamp(-5), "a"),
        (1, make_timestamp(1), "c"),
        (2, make_timestamp(-5), "d"),
    ]


def test_ingest_keeps_earliest_fetched_track_and_never_updates_existing_plays(
    spark, store
):
    arrived_first = make_response(
        1, fetched_at=make_timestamp(9), items=[item(make_timestamp(), "a")]
    )
    fetched_first = make_response(
        2,
        fetched_at=make_timestamp(8),
        items=[
            item(make_timestamp(), None),
            item(make_timestamp(), "z"),
            item(make_timestamp(), "y"),
        ],
    )
    ingest_history(polls(spark, arrived_first, fetched_first), store)
    late_item = item(make_timestamp(days=-365), "old")
    ingest_history(
        polls(
            spark,
            make_response(
                3,
                fetched_at=make_timestamp(1),
                items=[item(make_timestamp(), "a"), late_item],
            ),
        ),
        store,
    )
    assert collect_plays(store) == [
        (1, make_timestamp(days=-365), "old"),
        (1, make_timestamp(), "y"),
    ]


def test_history_index_prunes_old_dates_without_missing_duplicates(
    spark, store, monkeypatch
):
    def ingest_plays(*times_by_listener):
        responses = [
            make_response(n, n, items=[item(time) for time in times])
            for n, times in enumerate(times_by_listener)
        ]
        return ingest_history(polls(spark, *responses), store).new_plays

    unindexed_time = make_timestamp(days=-100)
    inactive_listener_times = [make_timestamp(days=-400), make_timestamp(days=-300)]
    ingest_plays(
        [unindexed_time, *(make_timestamp(minute) for minute in range(60))],
        inactive_listener_times,
    )
    get_history_index(store)
    scanned_dates = []
    original_time_spans = merging.time_spans

    def spy_time_spans(df, column):
        spans = original_time_spans(df, column)
        scanned_dates.append([span.day for span in spans])
        return spans

    monkeypatch.setattr(merging, "time_spans", spy_time_spans)
    assert (
        ingest_plays(
            [make_timestamp(59), make_timestamp(20.5), make_timestamp(70)],
            [*inactive_listener_times, make_timestamp(days=-500)],
            [make_timestamp(days=-9)],
        )
        == 4
    )
    compact(store, LISTENING_HISTORY)
    assert (
        ingest_plays(
            [
                make_timestamp(70),
                make_timestamp(10),
                unindexed_time,
                make_timestamp(days=-99),
            ],
            [make_timestamp(days=-500)],
        )
        == 1
    )
    assert scanned_dates == [
        [],
        [
            unindexed_time.date(),
            make_timestamp(days=-99).date(),
            make_timestamp().date(),
        ],
    ]


def test_ingest_pushes_down_time_filters_to_adopted_export(
    configured, tmp_path, monkeypatch
):
    spark = configured({"spark.sql.maxMetadataStringLength": "10000"})
    store = Store(spark, str(tmp_path / "store"))
    physical_plans = []
    archive = write_archive(
        tmp_path,
        {
            "listening_history": [
                make_play(1, make_timestamp(days=-day)) for day in range(1000)
            ]
        },
    )
    adopt_export(store, LISTENING_HISTORY, f"{archive}/listening_history.parquet")
    original_append = Store.append

    def spy_append(self, table, df, *args):
        physical_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_append(self, table, df, *args)

    monkeypatch.setattr(Store, "append", spy_append)
    late_polls_df = polls(
        spark,
        make_response(
            1,
            items=[
                item(make_timestamp(minute, days=day))
                for minute in (0, 5)
                for day in (0, -900)
            ],
        ),
    )
    assert [ingest_history(late_polls_df, store) for _ in range(2)] == [
        HistoryLoadResult(4, 2, 1002),
        HistoryLoadResult(4, 0, 1002),
    ]
    pushed_filters = re.findall(
        r"listening_history\.parquet.*PushedFilters: (.*), ReadSchema",
        "\n".join(physical_plans),
    )
    assert pushed_filters and all(
        re.search(r"LessThanOrEqual\(played_at_utc,2021-10-1.*2024-", predicates)
        for predicates in pushed_filters
    )
    assert not store.exists(HISTORY_INDEX)


def test_new_plays_excludes_existing_plays_when_batch_spans_many_dates(spark):
    existing_plays = [
        make_play(1, make_timestamp(minute, days=day * day))
        for day in range(100)
        for minute in (0, 1)
    ]
    batch = [*existing_plays[::2], make_play(1, make_timestamp(2, days=400))]
    new_plays_df = new_plays(
        make_history_df(spark, batch), make_history_df(spark, existing_plays)
    )
    assert collect_sorted_rows(new_plays_df, "played_at_utc") == [
        (make_timestamp(2, days=400),)
    ]


def test_items_without_valid_timestamp_are_quarantined_once(spark, store):
    poll = make_response(1, items=[item("n/a"), item(make_timestamp()), None])
    for _ in range(2):
        ingest_history(polls(spark, poll, poll), store)
    records = [
        json.loads(record)
        for (record,) in collect_sorted_rows(
            store.read(rejects_of(LISTENING_HISTORY)), "record"
        )
    ]
    assert [(record["position"], record.get("played_at")) for record in records] == [
        (1, "n/a"),
        (3, None),
    ]
    assert len(collect_plays(store)) == 1


def test_refresh_keeps_latest_fifty_plays_and_preserves_listeners_without_new_plays(
    spark, store
):
    refresh_recent_plays(
        polls(
            spark,
            *(
                make_response(n, listener_id=n, items=[item(make_timestamp(-1))])
                for n in (1, 2, 3)
            ),
        ),
        store,
    )
    responses = [
        make_response(
            4 + n,
            items=[
                item(make_timestamp(minute)) for minute in range(20 * n, 20 * n + 40)
            ],
        )
        for n in (0, 1)
    ]
    refresh_recent_plays(
        polls(spark, *responses, make_response(6, listener_id=2, items=[])), store
    )
    expected = [
        *((1, make_timestamp(minute), "t") for minute in range(10, 60)),
        (2, make_timestamp(-1), "t"),
        (3, make_timestamp(-1), "t"),
    ]
    assert collect_plays(store, RECENTLY_PLAYED) == expected


def test_replay_requires_snapshot_and_completes_load(spark, store):
    with pytest.raises(LookupError, match="recently_played"):
        replay_history(store)
    refresh_recent_plays(
        polls(
            spark,
            make_response(
                1, items=[item(make_timestamp(), "t", "a", duration_ms=1000)]
            ),
        ),
        store,
    )
    assert [replay_history(store).new_plays for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(store.read(LISTENING_HISTORY)) == collect_sorted_rows(
        store.read(RECENTLY_PLAYED)
    )
    assert store.exists(ARTIST_GENRES) and store.read(ARTIST_GENRES).isEmpty()
