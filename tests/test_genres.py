import pytest

from playledger.analytics.genres import orphan_genre_artists, single_genre_artists
from playledger.model.feeds import ARTIST_TAGS
from playledger.model.tables import ARTIST_GENRES, LISTENING_HISTORY
from playledger.operators.artists import artists_missing_genres
from playledger.plans.compaction import compact
from playledger.plans.genres import enrich_genres
from playledger.plans.quarantine import rejects_of
from tests.builders import (
    make_timestamp,
    make_feed_df,
    make_df,
    make_history_df,
    make_play,
    make_tags_response,
    make_table_df,
)
from tests.compare import collect_sorted_rows


def append_artist_plays(store, *artists):
    listener_id = store.version(LISTENING_HISTORY).number
    plays = [
        make_play(listener_id, make_timestamp(n), artist_id=artist_id, artist=name)
        for n, (artist_id, name) in enumerate(artists)
    ]
    store.append(LISTENING_HISTORY, make_history_df(store.spark, plays))


def run_genre_enrichment(store, *responses):
    return enrich_genres(make_feed_df(store.spark, ARTIST_TAGS, *responses), store)


def test_latest_response_is_limited_to_five_tags_before_deduplication(store):
    append_artist_plays(store, ("1", "Ana"))
    latest_response = make_tags_response(
        1,
        "Ana",
        "Rock",
        "rock",
        "Pop",
        "Indie",
        "JAZZ",
        "Folk",
        fetched_at=make_timestamp(9),
    )
    assert (
        run_genre_enrichment(
            store, latest_response, make_tags_response(2, "Ana", "Outdated")
        )
        == 4
    )
    assert collect_sorted_rows(store.read(ARTIST_GENRES), "genre") == [
        ("indie",),
        ("jazz",),
        ("pop",),
        ("rock",),
    ]


def test_retries_missing_responses_but_not_responses_without_tags(store):
    append_artist_plays(store, ("1", "Empty"), ("2", "Error"), ("3", "Unanswered"))
    run_genre_enrichment(
        store,
        make_tags_response(1, "Empty"),
        make_tags_response(2, "Error", toptags=None),
        make_tags_response(3, "unanswered", "wrong case"),
    )
    assert (
        run_genre_enrichment(
            store,
            *(
                make_tags_response(4, name, "rock")
                for name in ("Empty", "Error", "Unanswered")
            )
        )
        == 1
    )
    expected = [("1", "unknown"), ("2", "unknown"), ("3", "rock")]
    assert (
        collect_sorted_rows(store.read(ARTIST_GENRES), "artist_id", "genre") == expected
    )


def test_same_name_artists_share_tags_and_renamed_artist_gets_tags_from_both_names(
    store,
):
    append_artist_plays(store, ("aB", "Old"), ("aB", "New"), ("Ab", "Old"))
    run_genre_enrichment(
        store,
        make_tags_response(1, "Old", "rock", "folk"),
        make_tags_response(2, "New", "rock"),
    )
    expected = [
        ("Ab", "Old", "folk"),
        ("Ab", "Old", "rock"),
        ("aB", "New", "rock"),
        ("aB", "Old", "folk"),
    ]
    assert collect_sorted_rows(store.read(ARTIST_GENRES)) == expected


def test_invalid_ids_and_tags_are_quarantined(store):
    append_artist_plays(store, ("1", "Ana"), (None, "Local file"), ("i" * 101, "Long"))
    assert (
        run_genre_enrichment(store, make_tags_response(1, "Ana", None, "g" * 256, ""))
        == 1
    )
    reasons = [
        reason
        for (reason,) in collect_sorted_rows(
            store.read(rejects_of(ARTIST_GENRES)), "reason"
        )
    ]
    assert reasons == [
        "artist_id: max_length",
        "artist_id: not_null",
        "genre: max_length",
        "genre: not_null",
    ]


def test_incremental_enrichment_finds_new_artists_after_compaction(store):
    responses = [
        make_tags_response(1, "Ana", "rock"),
        make_tags_response(2, "Bo", "pop"),
    ]
    append_artist_plays(store, ("1", "Ana"))
    run_genre_enrichment(store, *responses)
    append_artist_plays(store, ("2", "Bo"))
    compact(store, LISTENING_HISTORY)
    assert [run_genre_enrichment(store, *responses) for _ in range(2)] == [1, 0]


@pytest.mark.parametrize("tagged, missing", [(["a"], ["b"]), ([], ["a", "b", None])])
def test_null_artist_id_is_reported_missing_only_when_genres_table_is_empty(
    spark, tagged, missing
):
    artists_df = make_df(
        spark, "artist_id string, artist string", [("a", "A"), ("b", None), (None, "C")]
    )
    genres_df = make_table_df(
        spark, ARTIST_GENRES, [(artist_id, None, "rock") for artist_id in tagged]
    )
    assert [
        row[0]
        for row in collect_sorted_rows(artists_missing_genres(artists_df, genres_df))
    ] == missing


@pytest.mark.parametrize("played, confirmed", [(["a"], True), (["a", None], False)])
def test_orphans_are_unconfirmed_when_history_has_null_artist_id(
    spark, played, confirmed
):
    history_df = make_df(
        spark, "artist_id string", [(artist_id,) for artist_id in played]
    )
    genres_df = make_table_df(
        spark,
        ARTIST_GENRES,
        [("a", "A", "rock"), ("b", "B", "rock"), ("b", "B", "pop")],
    )
    assert collect_sorted_rows(
        orphan_genre_artists(genres_df, history_df, history_df)
    ) == [("b", "B", confirmed)]


def test_single_genre_artists_returns_all_name_genre_pairs_for_renamed_artist(spark):
    genres_df = make_table_df(
        spark, ARTIST_GENRES, [("1", "Old", "rock"), ("1", "New", "pop")]
    )
    expected = [("pop", "New"), ("pop", "Old"), ("rock", "New"), ("rock", "Old")]
    assert (
        collect_sorted_rows(single_genre_artists(genres_df), "genre", "artist")
        == expected
    )
