"""Compare approximate query results with exact reference results."""

import pytest
from pyspark.sql import functions as F

from playledger.analytics import estimates as sketches
from playledger.queries import estimates, estimates_sql
from tests.compare import sort_rows, collect_sorted_rows, run_reference_sql


@pytest.fixture(params=["large_archive", "awkward_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def get_exact_rows(query, archive):
    return sort_rows(run_reference_sql(query, archive)[1])


def assert_close(actual, expected, exact_columns):
    """Assert that the first `exact_columns` columns match exactly and the rest are within tolerance.

    At least 99% of estimates must be within 5% and all within 20%, with minimum
    absolute tolerances of 2 and 3 respectively.
    """
    assert [row[:exact_columns] for row in actual] == [
        row[:exact_columns] for row in expected
    ]
    pairs = [
        pair
        for rows in zip(actual, expected)
        for pair in zip(*(row[exact_columns:] for row in rows))
    ]
    assert all(
        abs(estimate - exact) <= max(0.2 * exact, 3) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ) >= 0.99 * len(pairs)


def test_artist_audiences(spark, archive):
    actual = collect_sorted_rows(estimates.approx_artist_audience(spark, archive))
    assert_close(
        actual,
        get_exact_rows(estimates_sql.EXACT_ARTIST_AUDIENCE_SQL, archive),
        exact_columns=2,
    )


def test_artist_audiences_when_cardinality_exceeds_sketch_size(spark):
    history_df = spark.range(2_000_000).selectExpr(
        "id % 1000000 as listener_id", "cast(id % 10 as string) as artist_id"
    )
    expected = [(str(artist), 200_000, 100_000) for artist in range(10)]
    assert_close(
        collect_sorted_rows(sketches.estimate_artist_audience(history_df)),
        expected,
        exact_columns=2,
    )


def test_active_listeners(spark, archive):
    actual = collect_sorted_rows(estimates.approx_active_listeners(spark, archive))
    assert_close(
        actual,
        get_exact_rows(estimates_sql.EXACT_ACTIVE_LISTENERS_SQL, archive),
        exact_columns=3,
    )


def assert_heavy_hitters(actual, play_counts):
    total = sum(play_counts.values())
    assert {track for track, count in play_counts.items() if count >= total / 2000} <= {
        track for track, *_ in actual
    }
    for track, estimate, reported_total in actual:
        assert (
            play_counts[track] >= total / 4000
            and abs(estimate - play_counts[track]) <= total / 4000
            and reported_total == total
        )


def test_heavy_hitter_tracks(spark, archive):
    actual = collect_sorted_rows(estimates.approx_heavy_tracks(spark, archive))
    assert_heavy_hitters(
        actual, dict(get_exact_rows(estimates_sql.EXACT_TRACK_PLAYS_SQL, archive))
    )


def test_heavy_hitter_tracks_when_cardinality_exceeds_sketch_size(spark):
    hot_key = F.floor(F.sqrt(F.pmod(F.hash("id"), F.lit(600**2))))
    track_id = (
        F.when(F.col("id") % 4 == 0, -hot_key).otherwise(F.col("id")).cast("string")
    )
    history_df = spark.range(400_000, numPartitions=5).select(
        track_id.alias("track_id")
    )
    actual = collect_sorted_rows(sketches.heavy_hitter_tracks(history_df))
    assert len(actual) > 100
    assert_heavy_hitters(
        actual, dict(collect_sorted_rows(history_df.groupBy("track_id").count()))
    )


def test_similar_listeners(spark, archive):
    actual = collect_sorted_rows(estimates.approx_similar_listeners(spark, archive))
    expected = get_exact_rows(estimates_sql.EXACT_SIMILAR_LISTENERS_SQL, archive)
    assert (
        expected
        and set(actual) <= set(expected)
        and len(set(actual)) == len(actual) >= 0.9 * len(expected)
    )
