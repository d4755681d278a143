"""Crawled text can contain invalid UTF-8. Spark and Parquet pass it through, so every operator must handle it."""

import pytest

import corpus_pipeline
from playledger.llm import queries
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_text

NUM_DOCUMENTS = 40


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("broken")
    languages = ["ka", "zu"] * (NUM_DOCUMENTS // 2)
    # The synthetic texts deliberately end with an invalid byte and a truncated multibyte sequence.
    rows = [
        (doc_id, generate_text(doc_id, 60, lang).encode() + b" \xff \xc3", lang)
        for doc_id, lang in enumerate(languages)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text binary, lang string")
    tables = {
        "documents": docs_df.selectExpr(
            "doc_id", "string(text) as text", "lang", "lang as source"
        ),
        "labels": docs_df.selectExpr(
            "doc_id", "1 as quality", "int(doc_id % 4 = 0) as toxic"
        ),
        "benchmark": docs_df.filter("doc_id = 3").selectExpr(
            "doc_id as item_id", "string(text) as text"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query, holds",
    [
        (queries.document_languages, "lang_pred = if(doc_id % 2 = 0, 'ka', 'zu')"),
        (queries.document_toxicity, "score between 0 and 1"),
        (queries.document_quality, "predicted = 1"),
        (queries.document_likelihoods, "n_tokens = 63 and score < 0"),
        (queries.benchmark_contamination, "contaminated = (doc_id = 3)"),
        (queries.near_duplicate_documents, "component_id = doc_id"),
    ],
)
def test_query_returns_expected_result_for_every_document(spark, corpus, query, holds):
    assert (
        collect_sorted_rows(query(spark, corpus).selectExpr(holds))
        == [(True,)] * NUM_DOCUMENTS
    )


def test_pipeline_preserves_invalid_utf8_bytes(spark, corpus):
    input_rows, output_rows = (
        set(collect_sorted_rows(docs_df.selectExpr("doc_id", "hex(text)")))
        for docs_df in (
            queries.read(spark, corpus, "documents"),
            corpus_pipeline.run(spark, corpus),
        )
    )
    assert output_rows and output_rows < input_rows
