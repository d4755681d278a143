"""Check that operators that split each key's rows into buckets match an unbucketed reference implementation."""

import random
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from playledger.operators import joins
from playledger.operators.ordering import (
    as_of_join,
    with_next_row,
    with_global_row_number,
    with_running_aggregate,
)
from playledger.queries import reports
from tests.builders import make_timestamp, make_df
from tests.compare import collect_sorted_rows

SCHEMA = "id int, key int, time timestamp"
WINDOW_DURATION = timedelta(minutes=30)


def generate_events(seed, count=300):
    """Generate rows on a ten-minute grid across several time buckets, so many tie or are exactly WINDOW_DURATION apart."""
    rng = random.Random(seed)
    return [
        (row_id, rng.randrange(3), make_timestamp(10 * rng.randint(-90, 90)))
        for row_id in range(count)
    ]


def test_next_row_is_found_across_bucket_boundaries(spark):
    rows = generate_events(1)
    expected = []
    for row_id, key, time in rows:
        candidates = [
            (t, n)
            for n, k, t in rows
            if k == key and (time, row_id) < (t, n) and t <= time + WINDOW_DURATION
        ]
        expected.append((row_id, min(candidates)[1] if candidates else None))
    result_df = with_next_row(
        make_df(spark, SCHEMA, rows),
        "key",
        "time",
        WINDOW_DURATION,
        ["id"],
        ties=["id"],
    )
    assert (
        collect_sorted_rows(result_df.selectExpr("id", "next.id as next_id"))
        == expected
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_row_within_tolerance(spark, forward):
    left_rows = generate_events(2)
    right_rows = generate_events(3, 200)
    expected = []
    for row_id, key, time in left_rows:
        candidates = [
            (n, t)
            for n, k, t in right_rows
            if k == key and abs(t - time) <= WINDOW_DURATION and (t > time) == forward
        ]
        expected.append(
            (
                row_id,
                max(((-abs(t - time), n) for n, t in candidates), default=(0, None))[1],
            )
        )
    result_df = as_of_join(
        make_df(spark, SCHEMA, left_rows),
        make_df(spark, SCHEMA, right_rows),
        ["key"],
        "time",
        WINDOW_DURATION,
        forward,
    )
    assert (
        collect_sorted_rows(result_df.selectExpr("id", "match.id as match_id"))
        == expected
    )


def test_next_row_rejects_tolerance_larger_than_bucket(spark):
    with pytest.raises(ValueError, match="cannot look further"):
        with_next_row(make_df(spark, SCHEMA, []), "key", "time", timedelta(days=1))


@pytest.mark.parametrize("aggregate, plain", [(F.sum, sum), (F.min, min), (F.max, max)])
def test_running_aggregate_includes_earlier_buckets(spark, aggregate, plain):
    rows = generate_events(4)
    expected = []
    for row_id, key, time in rows:
        preceding_ids = [n for n, k, t in rows if k == key and (t, n) < (time, row_id)]
        expected.append((row_id, plain(preceding_ids) if preceding_ids else None))
    hour_bucket = F.floor(F.unix_seconds("time") / 3600)
    result_df = with_running_aggregate(
        make_df(spark, SCHEMA, rows),
        "so_far",
        aggregate,
        "id",
        ["key"],
        hour_bucket,
        ["time", "id"],
    )
    assert collect_sorted_rows(result_df, "id", "so_far") == expected


def test_global_row_numbers_are_sequential_across_partitions(configured):
    spark = configured({"spark.sql.adaptive.enabled": "false"})
    numbered_df = with_global_row_number(
        spark.range(5000).repartition(3), [F.desc("id")]
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [tuple(row) for row in numbered_df.collect()] == [
        (i + 1, 4999 - i) for i in range(5000)
    ]


def test_tiled_self_join_emits_each_pair_in_large_group_exactly_once(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_SIDE", 7)
    rows = [(0 if row_id < 40 else row_id // 3, row_id) for row_id in range(61)]
    pairs_df = joins.self_join_within_groups(
        make_df(spark, "team int, id int", rows),
        ["team"],
        F.col("a.id") < F.col("b.id"),
    )
    expected = [
        (a, b) for (team_a, a), (team_b, b) in combinations(rows, 2) if team_a == team_b
    ]
    assert (
        collect_sorted_rows(pairs_df.selectExpr("a.id as a", "b.id as b")) == expected
    )


def test_history_report_is_sorted_newest_first(configured, small_archive):
    spark = configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    history_pdf = (
        reports.history_newest_first(spark, small_archive).toArrow().to_pandas()
    )
    assert history_pdf.played_at_utc.is_monotonic_decreasing
    assert history_pdf.position.tolist() == list(range(1, len(history_pdf) + 1))
