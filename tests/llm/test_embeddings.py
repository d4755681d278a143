import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from playledger.llm import embeddings, queries
from playledger.llm.embeddings import near_duplicate_vectors
from playledger.llm.projections import SignSketches, PStableHashes
from tests.builders import make_df
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import compute_component_min_ids, add_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, kind int"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(unit_vectors.shape)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )


def test_lsh_meets_recall_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(1)
    lsh = PStableHashes(0.93, projections=12, recall=0.99, seed=0)
    unit_vectors = l2_normalize(rng.standard_normal((3000, 64)))
    similar_collisions, unrelated_collisions = (
        (
            lsh.buckets(unit_vectors)
            == lsh.buckets(make_vectors_at_cosine(unit_vectors, cosine, rng))
        )
        for cosine in (0.93, 0)
    )
    assert (
        similar_collisions.any(axis=1).mean() >= 0.98
        and unrelated_collisions.any(axis=1).mean() < 0.005
    )


@pytest.mark.parametrize("cosine, least, most", [(0.93, 0.998, 1), (0, 0, 0)])
def test_sketch_filter_keeps_pairs_at_threshold_and_rejects_unrelated_pairs(
    cosine, least, most
):
    rng = np.random.default_rng(5)
    sketcher = SignSketches(0.93, recall=0.9999, seed=0)
    unit_vectors = l2_normalize(rng.standard_normal((3000, 64)))
    sketches = sketcher.sketches(
        np.stack(
            [
                unit_vectors,
                -unit_vectors,
                make_vectors_at_cosine(unit_vectors, cosine, rng),
            ],
            axis=1,
        ).reshape(-1, 64)
    )
    base_mask, opposite_mask, paired_mask = (
        sketcher.have_company(sketches, np.arange(0, 9001, 3)).reshape(-1, 3).T
    )
    assert (
        least <= base_mask.mean() <= most
        and (base_mask == paired_mask).all()
        and not opposite_mask.any()
    )
    assert not sketcher.have_company(sketches, np.arange(9001)).any()


def test_false_positive_bucket_collisions_are_excluded_from_tiles(spark, monkeypatch):
    rng = np.random.default_rng(6)
    tile_dfs = []
    make_tiles = embeddings._tiles
    monkeypatch.setattr(
        embeddings,
        "_tiles",
        lambda *args: tile_dfs.append(make_tiles(*args)) or tile_dfs[-1],
    )
    unit_vectors = l2_normalize(rng.standard_normal((500, 64)))
    vectors = np.vstack(
        [unit_vectors, make_vectors_at_cosine(unit_vectors[:1], 0.95, rng)]
    ).tolist()
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors))).withColumn(
        "kind", F.lit("any")
    )
    result_df = near_duplicate_vectors(vectors_df, 0.93, within="kind", projections=3)
    assert collect_sorted_rows(result_df.where("n_links > 0")) == [
        (0, 1, 0, True),
        (500, 1, 0, False),
    ]
    assert tile_dfs[0].select("node").distinct().count() == 2


def test_links_and_components_match_brute_force_with_many_near_duplicates(configured):
    spark = configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((100, 32)))
    chain = [base_vectors[:1]]
    for _ in range(9):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    cluster = make_vectors_at_cosine(np.tile(base_vectors[1], (100, 1)), 0.995, rng)
    above_threshold = make_vectors_at_cosine(
        np.tile(base_vectors[1], (40, 1)), 0.94, rng
    )
    below_threshold = make_vectors_at_cosine(base_vectors[2:42], 0.9299, rng)
    vectors = np.vstack(
        [
            base_vectors,
            *chain,
            cluster,
            3 * cluster[:10],
            cluster[:30],
            above_threshold,
            below_threshold,
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    kinds = (rng.random(len(vectors)) < 0.1).astype(int)

    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93)
        & (kinds[:, None] == kinds)
        & ~np.eye(len(ids), dtype=bool)
    )
    components = compute_component_min_ids(ids, np.argwhere(adjacency).tolist())
    expected = zip(
        ids,
        adjacency.sum(axis=1).tolist(),
        components,
        np.equal(ids, components).tolist(),
    )
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, list(zip(ids, vectors.tolist(), kinds.tolist()))
    )
    result_df = near_duplicate_vectors(
        vectors_df, 0.93, within="kind", projections=6, recall=0.99999, tile_side=30
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_links_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    tile_dfs = []
    make_tiles = embeddings._tiles
    monkeypatch.setattr(
        embeddings,
        "_tiles",
        lambda *args: tile_dfs.append(make_tiles(*args)) or tile_dfs[-1],
    )
    cluster = make_vectors_at_cosine(
        np.tile(l2_normalize(rng.standard_normal(32)), (3000, 1)), 0.999, rng
    )
    result_df = near_duplicate_vectors(
        make_df(spark, VECTORS_SCHEMA, list(enumerate(cluster.tolist()))), 0.93
    )
    assert collect_sorted_rows(result_df) == [
        (vec_id, 2999, 0, vec_id == 0) for vec_id in range(3000)
    ]
    assert tile_dfs[0].isEmpty()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    cases = {
        **{
            (vec_id, occurrence): (vector, 1, 0, vec_id)
            for vec_id, vector in enumerate(invalid_vectors)
            for occurrence in (0, 1)
        },
        **{(10, occurrence): ([1.0, 2.0], None, 0, 10) for occurrence in (0, 1)},
        **{(20, occurrence): ([1.0, 2.0], 1, 4, 20) for occurrence in (0, 1)},
        (21, 0): ([1e300, 2e300], 1, 4, 20),
        (22, 0): ([1e-300, 2e-300], 1, 4, 20),
        (None, 0): ([2.0, 4.0], 1, 4, 20),
        (None, 1): ([-1.0, 0.0], 1, 0, None),
        (20, 2): ([1.0, 2.0, 0.0], 1, 0, 20),
        (30, 0): ([1.0, 2.0], 2, 0, 30),
        (40, 0): ([1.0] * 3000, 1, 1, 40),
        (41, 0): ([1.0] * 2999 + [0.0], 1, 1, 40),
        (50, 0): ([0.0, -1.0], 1, 1, 50),
        (51, 0): ([-0.0, -1.0], 1, 1, 50),
        (60, 0): ([1.0], 1, 0, 60),
    }
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(vec_id, vector, kind) for (vec_id, _), (vector, kind, *_) in cases.items()],
    )
    result_df = near_duplicate_vectors(
        add_conflicting_columns(vectors_df, "n_links", "kept", "vector"),
        0.93,
        within="kind",
    )
    expected = [
        (vec_id, n_links, component_id, vec_id is not None and vec_id == component_id)
        for (vec_id, _), (*_, n_links, component_id) in cases.items()
    ]
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, []), 0.9).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, []), 1.5)


def test_production_settings_achieve_high_recall_just_above_threshold(spark, tmp_path):
    rng = np.random.default_rng(3)
    unit_vectors = l2_normalize(rng.standard_normal((400, 64)))
    vectors = np.vstack(
        [unit_vectors, make_vectors_at_cosine(unit_vectors, 0.931, rng)]
    ).tolist()
    vectors_df = make_df(
        spark,
        "vec_id bigint, embedding array<float>, label int",
        [(*row, 1) for row in enumerate(vectors)],
    )
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result_pdf = queries.near_duplicate_embeddings(spark, str(tmp_path)).toPandas()
    assert result_pdf.n_links.max() == 1 and result_pdf.n_links.mean() >= 0.97
    assert (result_pdf.component_id % 400 == result_pdf.vec_id % 400).all()
