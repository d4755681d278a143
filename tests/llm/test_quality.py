import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import queries
from playledger.llm.quality import QualityIndex, fit_quality_index, score_quality
from playledger.llm.samples import LabelledCorpus, draw_sample
from tests.builders import make_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    records,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, quality int"


def example(doc_id):
    """Build a synthetic labelled row. Every fourth row is low quality: all caps or a single repeated word."""
    text = generate_text(doc_id, 40 + doc_id % 50)
    low_quality_text = (
        text.upper().replace(" ", "!! ") if doc_id % 8 else f"{text[:6]} " * 60
    )
    return (doc_id, text, 1) if doc_id % 4 else (doc_id, low_quality_text, 0)


def labelled(spark, data, num_partitions=2):
    data = make_df(spark, LABELLED_SCHEMA, data).repartition(num_partitions)
    return LabelledCorpus(data, data, "quality")


@pytest.fixture(scope="module")
def index(spark):
    return fit_quality_index(
        labelled(spark, [example(doc_id) for doc_id in range(200)])
    )


def test_scores_match_brute_force_weighted_knn(spark, index):
    examples = [example(doc_id) for doc_id in range(1000, 1300)]
    mixed_quality_rows = [
        (
            -number,
            f"{example(4 * number)[1]} {generate_text(number, 10 * number)}",
            None,
        )
        for number in range(1, 20)
    ]
    scored_rows = records(
        score_quality(
            make_df(spark, LABELLED_SCHEMA, examples + mixed_quality_rows).coalesce(1),
            index,
            neighbours=90,
        )
    )
    for row in scored_rows:
        similarities = np.round(
            index.vectors @ index.embed(pa.array([row["text"]]))[0], 9
        )
        weights = (
            np.where(similarities >= max(sorted(similarities)[-90], 0), similarities, 0)
            ** 16
        )
        assert row["score"] == pytest.approx(
            np.average(index.labels, weights=weights), abs=1e-6
        )
    assert all(
        row["predicted"] == row["quality"] for row in scored_rows[: len(examples)]
    )
    assert any(0.05 < row["score"] < 0.95 for row in scored_rows)


def test_vote_includes_all_neighbours_tied_at_rank_k():
    vectors = np.array([[1, 0], [0.6, 0.8], [0.6, -0.8], [-1, 0]])
    tied_index = QualityIndex(None, None, vectors, np.array([1, 0, 1, 0]))
    assert tied_index.vote(
        np.array([[1.0, 0]]), neighbours=2, sharpness=1
    ) == pytest.approx([1.6 / 2.2])


def test_handles_edge_case_rows(spark, index):
    scored_rows = records(
        score_quality(
            add_conflicting_columns(
                make_docs_df(spark, make_edge_case_rows()), "score", "predicted"
            ),
            index,
        )
    )
    assert [
        (row["doc_id"], row["text"]) for row in scored_rows
    ] == make_edge_case_rows()
    assert [row["score"] for row in scored_rows[:3]] == pytest.approx(
        [index.labels.mean()] * 3
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored_rows
    )
    assert_extra_columns_preserved(scored_rows)


def test_handles_empty_input(spark, index):
    assert records(score_quality(make_docs_df(spark, []), index)) == []
    assert (
        score_quality(
            make_docs_df(spark, [(1, "any")]), fit_quality_index(labelled(spark, []))
        )
        .first()
        .score
        == 0.5
    )


def test_sample_deduplicates_texts_and_skips_null_labels_and_keys(spark):
    duplicate_rows = [
        (1, "a", 1),
        (2, "a", 1),
        (3, "a", 0),
        (4, "tie", 0),
        (5, "tie", 1),
        (6, None, 1),
        (6, None, 1),
    ]
    sample = draw_sample(
        labelled(spark, [*duplicate_rows, (7, "no label", None), (None, "no key", 1)]),
        10,
        100,
        seed=0,
    )
    assert sorted(zip(sample.texts.to_pylist(), sample.labels)) == [
        ("", 1),
        ("a", 1),
        ("tie", 0),
    ]


def test_sample_respects_size_limits_regardless_of_partitioning(spark):
    rows = [(doc_id, f"{doc_id:010d}", int(doc_id < 10)) for doc_id in range(100)] + [
        (100, "long " * 100, 1)
    ]
    first, second = (
        draw_sample(
            labelled(spark, rows, num_partitions), 50, 400, seed=1, balanced=True
        )
        for num_partitions in (1, 5)
    )
    assert first.texts == second.texts and (len(first.texts), first.labels.sum()) == (
        30,
        10,
    )
    assert [int(text) < 10 for text in first.texts.to_pylist()] == first.labels.tolist()
    assert first.weights.sum() == pytest.approx(len(rows))


def test_predicts_held_out_labels(spark, small_archive):
    held_out_df = queries.document_quality(spark, small_archive).where("held_out")
    predictions = held_out_df.join(
        queries.read(spark, small_archive, "labels"), "doc_id"
    ).toPandas()
    assert all(
        (group.predicted == label).mean() >= 0.9
        for label, group in predictions.groupby("quality")
    )
