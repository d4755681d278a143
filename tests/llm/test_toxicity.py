import random

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import queries
from playledger.llm.samples import LabelledCorpus, Sample
from playledger.llm.toxicity import (
    ForwardPass,
    fit_toxicity_model,
    initial_parameters,
    score_toxicity,
    train_on_sample,
)
from tests.builders import make_df
from tests.llm.corpus import (
    VOCABULARIES,
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    records,
    add_conflicting_columns,
)
from tests.llm.gradients import assert_gradients_match, perturb_parameters

LABELLED_SCHEMA = "doc_id bigint, text string, toxic int"
# Synthetic insults used as test data.
INSULTS = ["grobnik", "snarfle", "vexwit"]


def insert_insult(text, position, insult=INSULTS[0]):
    words = text.split()
    return " ".join([*words[:position], insult, *words[position:]])


def train_toxicity_classifier(toxic_texts, clean_texts, sample_weight=1):
    labels = np.repeat(np.float32([1, 0]), [len(toxic_texts), len(clean_texts)])
    return train_on_sample(
        Sample(
            pa.array([*toxic_texts, *clean_texts]),
            labels,
            np.full_like(labels, sample_weight),
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    clean_rows = [
        (doc_id, generate_text(doc_id, rng.randint(1, 150)), 0) for doc_id in range(300)
    ]
    toxic_rows = [
        (
            doc_id,
            insert_insult(
                generate_text(doc_id, rng.randint(1, 150)),
                rng.randrange(150),
                rng.choice(INSULTS),
            ),
            1,
        )
        for doc_id in range(300, 360)
    ]
    training_df = make_df(
        spark,
        LABELLED_SCHEMA,
        [
            *clean_rows,
            *toxic_rows,
            (400, None, 0),
            (401, "unlabelled", None),
            (None, "no id", 1),
        ],
    )
    return fit_toxicity_model(LabelledCorpus(training_df, training_df, "toxic"))


def test_bidirectional_and_attention_gradients():
    rng = np.random.default_rng(1)
    parameters = perturb_parameters(initial_parameters(rng, 5), rng)
    parameters["inputs"] = rng.standard_normal(
        (6, 3, parameters["ahead_input"].shape[1])
    )
    mask = np.arange(6)[:, None] < np.array([6, 4, 1])
    weights = rng.standard_normal(3)

    def loss(params):
        return ForwardPass(params, params["inputs"], mask).logits @ weights

    gradients, input_gradients = ForwardPass(
        parameters, parameters["inputs"], mask
    ).gradients(weights)
    assert_gradients_match(
        loss, parameters, gradients | {"inputs": input_gradients}, rng
    )


def test_detects_insult_at_any_position(model):
    text = generate_text(1000, 70)
    scores = model.score(
        pa.array(
            [
                text,
                *(insert_insult(text, position, "GROBNIK!") for position in range(71)),
            ]
        )
    )
    assert scores[0] < 0.1 and scores[1:].min() > 0.7


def test_detects_unseen_insult_variant_by_stem():
    variants = [f"grobnik{suffix}" for suffix in VOCABULARIES["ka"]]
    toxic_texts = [
        insert_insult(generate_text(number, 40), number % 40, variants[number])
        for number in range(60)
    ]
    model = train_toxicity_classifier(
        toxic_texts, [generate_text(number, 40) for number in range(60, 360)]
    )
    clean_score, toxic_score = model.score(
        pa.array(
            [
                generate_text(1002, 40),
                insert_insult(generate_text(1002, 40), 9, variants[-1]),
            ]
        )
    )
    assert clean_score < 0.1 and toxic_score > 0.7


def test_weak_signals_exceed_threshold_only_when_dense():
    def generate_text_with_insults(seed, num_words, interval):
        segments = (
            generate_text(seed * 1000 + start, interval - 1)
            for start in range(0, num_words, interval)
        )
        return " ".join(insert_insult(segment, interval // 2) for segment in segments)

    # 40 of the 100 texts containing the insult are labelled clean, so no single window can reach the threshold.
    clean_texts = [
        (
            generate_text(number, 200)
            if number % 4
            else generate_text_with_insults(number, 1200, 1200)
        )
        for number in range(60, 220)
    ]
    model = train_toxicity_classifier(
        [generate_text_with_insults(number, 200, 50) for number in range(60)],
        clean_texts,
    )
    sparse_score, dense_score = model.score(
        pa.array(
            [
                generate_text_with_insults(1003, 1200, 1200),
                generate_text_with_insults(1004, 1200, 50),
            ]
        )
    )
    assert sparse_score < 0.7 < dense_score


def test_training_is_invariant_to_sample_weight_scale():
    toxic_texts = [insert_insult(generate_text(0, 30), 5)]
    clean_texts = [generate_text(number, 30) for number in range(1, 6)]
    baseline_model, scaled_model = (
        train_toxicity_classifier(toxic_texts, clean_texts, sample_weight)
        for sample_weight in (1, 2**20)
    )
    assert scaled_model.tone_weights == pytest.approx(baseline_model.tone_weights)


def test_single_trailing_insult_flips_prediction_for_long_text(spark, model):
    text = generate_text(1001, 400_000)
    scored_df = score_toxicity(
        make_docs_df(spark, [(1, text), (2, f"{text} {INSULTS[1]}")]),
        model,
        threshold=0.7,
    )
    assert dict(scored_df.select("doc_id", "predicted").collect()) == {1: 0, 2: 1}


def test_handles_edge_case_rows(spark, model):
    scored_rows = records(
        score_toxicity(
            add_conflicting_columns(
                make_docs_df(spark, make_edge_case_rows()), "score", "predicted"
            ),
            model,
        )
    )
    assert [
        (row["doc_id"], row["text"]) for row in scored_rows
    ] == make_edge_case_rows()
    assert all(0 <= row["score"] < 0.5 and row["predicted"] == 0 for row in scored_rows)
    assert scored_rows[0]["score"] == pytest.approx(scored_rows[1]["score"], rel=1e-4)
    assert_extra_columns_preserved(scored_rows)


def test_handles_empty_input_and_threshold_is_inclusive(spark, model):
    empty_df = make_df(spark, LABELLED_SCHEMA, [])
    assert records(score_toxicity(empty_df, model)) == []
    untrained_model = fit_toxicity_model(LabelledCorpus(empty_df, empty_df, "toxic"))
    assert score_toxicity(
        make_docs_df(spark, [(1, "any")]), untrained_model, threshold=0.5
    ).first()[2:] == (0.5, 1)


def test_predicts_held_out_labels(spark, large_archive):
    held_out_df = queries.document_toxicity(spark, large_archive).where("held_out")
    predictions = held_out_df.join(
        queries.read(spark, large_archive, "labels"), "doc_id"
    ).toPandas()
    assert predictions[predictions.toxic == 1].predicted.mean() >= 0.88
    assert predictions[predictions.toxic == 0].predicted.mean() <= 0.01
