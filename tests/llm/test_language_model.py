import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import next_symbol, queries
from playledger.llm.language_model import fit_language_model, score_texts
from playledger.llm.next_symbol import (
    END,
    SLOTS,
    SYMBOLS,
    UNITS,
    Prediction,
    log_likelihoods,
    window_gradients,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    records,
    add_conflicting_columns,
)
from tests.llm.gradients import assert_gradients_match, perturb_parameters

TRAINING_ROWS = [
    *(
        (number, f"The {generate_text(number, 40, language)}")
        for language in ("ka", "zu")
        for number in range(60)
    ),
    *[(None, None), (200, "École\x0bÉCOLE no\xa0break " + "long" * 20)] * 2,
]


def tokenize(text):
    """Split text into lowercase byte tokens, followed by None as the end-of-text marker."""
    return [*(text or "").encode().lower().split(), None]


def make_random_network(rng):
    return perturb_parameters(
        next_symbol.initial_parameters(np.ones(SYMBOLS), rng), rng
    )


def compute_reference_log_likelihood(parameters, symbols):
    """Compute the log-likelihood one symbol at a time using the standard GRU equations."""
    state, previous, total = np.zeros(UNITS), END, 0.0
    for symbol in symbols:
        input_proj = np.split(
            parameters["gru_input"] @ parameters["symbols"][previous]
            + parameters["gru_bias"][:, 0],
            3,
        )
        state_proj = np.split(parameters["gru_state"] @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - state_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        previous = symbol
        group, slot = divmod(symbol, SLOTS)
        for weights, target in [
            (parameters["classes"], group),
            (parameters["slots"][group], slot),
        ]:
            logits = weights @ np.append(state, 1)
            total += logits[target] - np.log(np.exp(logits).sum())
    return total


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model over several training rounds, with most words too rare to be broadcast."""
    return fit_language_model(
        make_docs_df(spark, TRAINING_ROWS), frequent_one_in=500, tokens_per_shard=1300
    )


def test_window_gradients_with_initial_state_and_text_boundary():
    rng = np.random.default_rng(1)
    parameters = make_random_network(rng)
    state = rng.standard_normal((3, UNITS))
    symbols = rng.integers(1, SYMBOLS, (7, 3))
    symbols[3, 1] = END

    def loss(params):
        trace = next_symbol.GRU.forward(
            params, params["symbols"][symbols[:-1]], state, symbols[:-1] != END
        )
        return (
            -Prediction(params, trace.states.reshape(-1, UNITS), symbols[1:].ravel())
            .log_probabilities()
            .sum()
        )

    gradients, _ = window_gradients(parameters, symbols[:-1], symbols[1:], state)
    assert gradients.keys() == parameters.keys()
    assert_gradients_match(loss, parameters, gradients, rng)


def test_factored_softmax_sums_to_one():
    rng = np.random.default_rng(2)
    states = np.tile(rng.standard_normal(UNITS), (SYMBOLS, 1))
    probabilities = np.exp(
        Prediction(
            make_random_network(rng), states, np.arange(SYMBOLS)
        ).log_probabilities()
    )
    assert probabilities.sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_texts(monkeypatch):
    monkeypatch.setattr(next_symbol, "SYMBOLS_PER_WINDOW", 8)
    rng = np.random.default_rng(3)
    parameters = make_random_network(rng)
    texts = [
        np.append(rng.integers(1, SYMBOLS, length), END)
        for length in (5, 0, 90, 17, 17)
    ]
    actual = log_likelihoods(
        parameters, np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    )
    assert actual == pytest.approx(
        [compute_reference_log_likelihood(parameters, text) for text in texts]
    )


def test_scores_match_reference_for_regular_and_edge_case_rows(spark, model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert 0 < len(model.lexicon.words) < len(counts) / 2
    assert model.masses.sum() == counts.total() + len(counts) + SYMBOLS / 2

    rows = TRAINING_ROWS[::20] + TRAINING_ROWS[-1:] + make_edge_case_rows()
    docs_df = add_conflicting_columns(make_docs_df(spark, rows), "score").selectExpr(
        "*", "text as copy"
    )
    scored_rows = records(score_texts(docs_df, model))
    assert Counter((row["doc_id"], row["copy"]) for row in scored_rows) == Counter(rows)
    assert_extra_columns_preserved(scored_rows)
    for row in scored_rows:
        frequencies = np.array([counts[token] for token in tokenize(row["copy"])])
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            np.count_nonzero(frequencies),
        )
        assert row["base_score"] == pytest.approx(
            np.log10((frequencies + 1) / (counts.total() + len(counts) + 1)).sum()
        )
        symbols = model.lexicon.encode(pa.array([row["copy"] or ""]))[
            0
        ].values.to_numpy()
        emission_log_prob = np.log10((frequencies + 1) / model.masses[symbols]).sum()
        expected = (
            compute_reference_log_likelihood(model.parameters, symbols) / math.log(10)
            + emission_log_prob
        )
        assert row["score"] == pytest.approx(expected, rel=1e-4)


def test_model_penalizes_language_switching(spark, model):
    ka_words = generate_text(500, 20).split()
    zu_words = generate_text(501, 20, "zu").split()
    alternating = [word for pair in zip(ka_words, zu_words) for word in pair]
    docs_df = make_docs_df(
        spark, [(1, " ".join(ka_words + zu_words)), (2, " ".join(alternating))]
    )
    grouped, mixed = score_texts(docs_df, model).orderBy("doc_id").collect()
    assert (
        grouped.base_score == pytest.approx(mixed.base_score)
        and grouped.score > mixed.score + 5
    )


def test_training_is_independent_of_partitioning(spark, model):
    retrained = fit_language_model(
        make_docs_df(spark, TRAINING_ROWS).repartition(3),
        frequent_one_in=500,
        tokens_per_shard=1300,
    )
    for name, values in model.parameters.items():
        np.testing.assert_allclose(retrained.parameters[name], values, atol=1e-4)


def test_handles_empty_input(spark, model):
    assert records(score_texts(make_docs_df(spark, []), model)) == []
    row = score_texts(
        make_docs_df(spark, [(1, "any words")]),
        fit_language_model(make_docs_df(spark, [])),
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_archive):
    held_out = (
        queries.document_likelihoods(spark, small_archive).where("held_out").toPandas()
    )
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2
