import random
import tracemalloc
from itertools import combinations

import pytest

from playledger.operators import overlap
from playledger.operators.minhash import find_similar_sets
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows


def make_memberships_df(spark, sets):
    return make_df(
        spark,
        "name string, member bigint",
        [(name, member) for name in sets for member in sets[name]],
    )


def compute_overlap_and_jaccard(left, right):
    return len(left & right), len(left & right) / len(left | right)


@pytest.mark.parametrize("block_rows", [15, 10_000])
def test_top_k_matches_brute_force_with_large_sets_and_high_frequency_member(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(overlap, "_PRODUCTS_AT_ONCE", 50)
    rng, frequent_member = random.Random(1), -(2**62)
    names = [*(f"set {number}" for number in range(60)), "", "～", "🎧"]
    sets = {
        name: {frequent_member, *rng.sample(range(40), rng.randint(0, 8))}
        for name in names
    }
    sets |= {
        "star": set(range(40)),
        "second star": set(range(10, 35)),
        "twin": sets["🎧"],
        "hermit": {98, 99},
    }

    expected = []
    for name, members in sets.items():
        candidates = [
            other for other in sets if other != name and len(members & sets[other]) > 1
        ]
        neighbors = [
            (other, *compute_overlap_and_jaccard(members, sets[other]))
            for other in candidates
        ]
        neighbors.sort(key=lambda neighbor: (-neighbor[2], -neighbor[1], neighbor[0]))
        expected += [
            (name, *neighbor, rank)
            for rank, neighbor in enumerate(neighbors[:4], start=1)
        ]
    assert_same_rows(
        collect_sorted_rows(
            overlap.find_top_k_similar_sets(
                make_memberships_df(spark, sets), 4, block_rows
            )
        ),
        expected,
    )


def test_top_k_memory_is_bounded_for_tile_with_millions_of_pairs(spark, monkeypatch):
    original_shared_counts = overlap._shared_counts
    peak_bytes = spark.sparkContext.accumulator(0)

    def traced_shared_counts(*args):
        tracemalloc.start()
        yield from original_shared_counts(*args)
        peak_bytes.add(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()

    monkeypatch.setattr(overlap, "_shared_counts", traced_shared_counts)
    names = [f"{number:04}" for number in range(1500)]
    result = overlap.find_top_k_similar_sets(
        make_memberships_df(spark, dict.fromkeys(names, (1, 2))), 1
    )
    assert collect_sorted_rows(result) == [
        (name, "0001" if name == "0000" else "0000", 2, 1.0, 1) for name in names
    ]
    assert 0 < peak_bytes.value < 64 * 2**20


def test_top_k_is_independent_of_arrow_batch_size(spark, configured):
    rng = random.Random(2)
    sets = {
        f"set {number}": rng.sample(range(30), rng.randint(2, 20))
        for number in range(40)
    }
    small_batch_spark = configured(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    expected, actual = (
        collect_sorted_rows(
            overlap.find_top_k_similar_sets(make_memberships_df(session, sets), 3)
        )
        for session in (spark, small_batch_spark)
    )
    assert expected and actual == expected


def test_minhash_has_exact_scores_and_high_recall_at_threshold(spark):
    sets = {f"copy {number}": set(range(-20, 0)) for number in range(6)} | {
        "near the copies": set(range(-19, 1))
    }
    sets |= {"small": {1, 2}, "small too": {1, 2}}
    for number in range(300):
        shift = 4 if number < 200 else 5
        sets[f"{number} a"] = set(range(100 * number, 100 * number + 12))
        sets[f"{number} b"] = {member + shift for member in sets[f"{number} a"]}

    eligible = sorted(name for name in sets if len(sets[name]) >= 10)
    pairs = (
        (a, b, *compute_overlap_and_jaccard(sets[a], sets[b]))
        for a, b in combinations(eligible, 2)
    )
    expected = {pair for pair in pairs if pair[3] >= 0.5}
    actual = collect_sorted_rows(
        find_similar_sets(make_memberships_df(spark, sets), threshold=0.5, min_size=10)
    )
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert all(pair[3] == 0.5 for pair in expected - set(actual))
    assert len(actual) >= 0.97 * len(expected)


def test_minhash_matches_are_independent_of_unrelated_sets(spark):
    def find_pairs_at_threshold(num_unrelated):
        first_member_expr = "if(id < 0, id * 100, (id div 2) * 100 + id % 2 * 4) as at"
        sets = spark.range(-num_unrelated, 1000).selectExpr(
            "id as name", first_member_expr
        )
        return collect_sorted_rows(
            find_similar_sets(
                sets.selectExpr("name", "explode(sequence(at, at + 11)) as member"), 0.5
            )
        )

    baseline = find_pairs_at_threshold(0)
    assert 475 <= len(baseline) <= 500 and find_pairs_at_threshold(9500) == baseline
