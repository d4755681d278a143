from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playledger.llm import language, queries
from playledger.llm.language import (
    estimate_proportions,
    fit_language_profiles,
    identify_languages,
    select_languages,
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

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (lang, generate_text(seed, 200, lang))
        for lang in VOCABULARIES
        for seed in range(5)
    ]
    return fit_language_profiles(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [*rows, (None, "ignored"), ("ka", None), ("digits", "123")],
        )
    )


def test_identifies_languages_and_proportions_in_mixed_text(spark, profiles):
    texts = [
        generate_text(10, 100, "ру").upper(),
        f"{generate_text(11, 60)} {generate_text(12, 140, 'zu')}",
        f"{generate_text(13, 50)}\n{generate_text(14, 20, 'zu')}\n{generate_text(15, 30, 'ру')}",
        f"{generate_text(16, 3000)} {generate_text(17, 1, 'zu')}",
        f"{generate_text(18, 20_000)} {generate_text(19, 30_000, 'ру')}",
    ]
    predictions = records(
        identify_languages(
            make_docs_df(spark, list(enumerate(texts))), profiles
        ).orderBy("doc_id")
    )
    assert [row["languages"] for row in predictions] == [
        ["ру"],
        ["zu", "ka"],
        ["ka", "ру", "zu"],
        ["ka"],
        ["ру", "ka"],
    ]
    for row, expected in zip(
        predictions, [[1], [0.7, 0.3], [0.5, 0.3, 0.2], [1], [0.6, 0.4]]
    ):
        assert row["proportions"] == pytest.approx(expected, abs=0.01)
        assert (row["lang_pred"], row["score"]) == (
            row["languages"][0],
            row["proportions"][0],
        )


@pytest.mark.parametrize(
    "shares",
    [(1, 0, 0, 0), (0.5, 0, 0.5, 0), (0.1, 0.3, 0, 0.6), (0.98, 0.01, 0.01, 0)],
)
def test_language_selection_matches_exhaustive_search(shares):
    rng = np.random.default_rng(1)
    likelihoods = rng.uniform(0.001, 0.05, (200, 4))
    likelihoods[np.arange(200), rng.choice(4, 200, p=shares)] = 1

    def compute_penalised_score(subset):
        return estimate_proportions(likelihoods[:, subset])[1] - np.log(201) * len(
            subset
        )

    best_subset = max(
        (
            list(subset)
            for size in range(1, 5)
            for subset in combinations(range(4), size)
        ),
        key=compute_penalised_score,
    )
    assert sorted(select_languages(likelihoods, penalty=1)[0]) == best_subset


def test_selects_first_language_on_tie():
    selected, proportions = select_languages(np.ones((10, 3)), penalty=1)
    assert (selected.tolist(), proportions.tolist()) == ([0], [1])


def test_handles_edge_case_rows(spark, profiles):
    docs_df = add_conflicting_columns(
        make_docs_df(spark, make_edge_case_rows()), "score", "languages", "lang_pred"
    )
    predictions = records(identify_languages(docs_df, profiles))
    assert profiles.languages == sorted(VOCABULARIES)
    assert [row["lang_pred"] for row in predictions] == ["und"] * 5 + ["ka"] * 6 + [
        "und"
    ]
    assert all(
        (row["score"], row["languages"]) == (0, [])
        for row in predictions
        if row["lang_pred"] == "und"
    )
    assert_extra_columns_preserved(predictions)


def test_ignores_invalid_utf8_bytes(spark, profiles):
    # Deliberately corrupted text.
    docs_df = spark.range(1).select(
        F.lit(b"kakiku \xff\xfe mamito").cast("string").alias("text")
    )
    assert (
        identify_languages(docs_df, profiles).select("lang_pred").first().lang_pred
        == "ka"
    )


def test_handles_empty_inputs(spark, profiles):
    assert records(identify_languages(make_docs_df(spark, []), profiles)) == []
    empty_profiles = fit_language_profiles(make_df(spark, LABELLED_SCHEMA, []))
    assert (
        identify_languages(make_docs_df(spark, [(1, "kakiku")]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )


def test_fit_rejects_more_than_max_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_profiles(make_df(spark, LABELLED_SCHEMA, [("a", "a"), ("b", "b")]))


def test_accuracy_on_held_out_documents(spark, small_archive):
    predictions_df = queries.document_languages(spark, small_archive).where("held_out")
    eval_pdf = predictions_df.join(
        queries.read(spark, small_archive, "documents"), "doc_id"
    ).toPandas()
    assert len(eval_pdf) > 200 and (eval_pdf.lang == eval_pdf.lang_pred).mean() >= 0.97
