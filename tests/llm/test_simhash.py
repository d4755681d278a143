import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from playledger.llm import queries, simhash
from playledger.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from playledger.llm.trie_join import hamming_forest
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    compute_component_min_ids,
    make_edge_case_rows,
    generate_text,
    records,
    add_conflicting_columns,
)


def find_pairs_within_hamming_distance(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize(
    "text, shingles",
    [
        (" \t\n", []),
        ("One", ["one"]),
        ("ÉCOLE\x0b no\xa0break", ["École no\xa0break"]),
        ("a b\r\nc d", ["a b c", "b c d"]),
        ("x x x x x y z", ["x x x"] * 3 + ["x x y", "x y z"]),
    ],
)
def test_fingerprint_is_strict_bitwise_majority_of_shingle_hashes(
    spark, monkeypatch, text, shingles
):
    monkeypatch.setattr(simhash, "SHINGLES_PER_BLOCK", 2)
    hashes = (
        spark.range(1)
        .select(*(F.xxhash64(F.lit(shingle)) for shingle in shingles))
        .first()
    )
    expected = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    assert fingerprint(text.encode(), 3) == expected


@pytest.mark.parametrize(
    "distance, values_per_task", [(0, 1000), (2, 1000), (5, 1000), (2, 60)]
)
def test_trie_join_components_match_brute_force_for_sparse_and_dense_clusters(
    configured, distance, values_per_task
):
    spark = configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(1)

    def flip_random_bits(bits, positions, count):
        return bits ^ sum(1 << position for position in rng.sample(positions, count))

    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(100))]
    sparse = {
        flip_random_bits(centre, range(64), rng.randint(0, 3))
        for centre in centres
        for _ in range(5)
    }
    dense = {
        flip_random_bits(centres[-1], range(31, 43), rng.randint(0, 12))
        for _ in range(200)
    }
    fingerprints = [to_signed_int64(bits) for bits in sparse | dense]

    edges = collect_sorted_rows(
        hamming_forest(
            make_df(spark, "node bigint", list(zip(fingerprints))),
            distance,
            values_per_task,
        )
    )
    actual_pairs = [
        (fingerprints.index(source), fingerprints.index(target))
        for source, target in edges
    ]
    assert compute_component_min_ids(
        fingerprints, actual_pairs
    ) == compute_component_min_ids(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, distance)
    )


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(spark):
    base_text = generate_text(7, 2000)
    near_duplicates = [
        (100 - number, f"{base_text} {generate_text(number, number)}")
        for number in range(15)
    ]
    rows = (
        near_duplicates
        + [(200 + number, generate_text(8, 50)) for number in range(30)]
        + make_edge_case_rows()
    )
    fingerprints = [
        to_signed_int64(fingerprint((text or "").encode(), 3)) for _, text in rows
    ]
    ids = [doc_id for doc_id, _ in rows]
    edges = find_pairs_within_hamming_distance(fingerprints, 2)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    docs_df = add_conflicting_columns(
        make_docs_df(spark, rows), "fingerprint", "component_id"
    )
    components = compute_component_min_ids(ids, edges)
    assert Counter(collect_sorted_rows(near_duplicate_groups(docs_df))) == Counter(
        zip(ids, fingerprints, components)
    )

    deduplicated_rows = records(drop_near_duplicates(docs_df))
    groups = set(zip(compute_component_min_ids(fingerprints, edges), components))
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(
        component for _, component in groups
    )
    assert list(deduplicated_rows[0]) == docs_df.columns
    assert_extra_columns_preserved(deduplicated_rows)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_docs_df(spark, [])).isEmpty()
    assert drop_near_duplicates(make_docs_df(spark, [])).isEmpty()


def test_near_duplicate_documents_query_matches_brute_force(spark, small_archive):
    ids, texts = zip(
        *collect_sorted_rows(
            queries.read(spark, small_archive, "documents"), "doc_id", "text"
        )
    )
    fingerprints = [fingerprint(text.encode(), 3) for text in texts]
    expected = zip(
        ids,
        (f"{bits:016x}" for bits in fingerprints),
        compute_component_min_ids(
            ids, find_pairs_within_hamming_distance(fingerprints, 2)
        ),
    )
    assert collect_sorted_rows(
        queries.near_duplicate_documents(spark, small_archive)
    ) == list(expected)
