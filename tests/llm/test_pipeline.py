from collections import Counter

import pytest

import corpus_pipeline
from playledger.llm import queries
from playledger.scratch import materialize
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_extra_columns_preserved,
    make_edge_case_rows,
    generate_text,
    records,
    add_conflicting_columns,
)

LEAKED_TEXT = generate_text(1, 20, "zu")
CLEAN_DOCS = [(number, generate_text(100 + number, 1500)) for number in range(40)]
# Synthetic low-quality documents.
LOW_QUALITY_DOCS = [
    (100 + number, generate_text(number, 80).upper().replace(" ", "!! "))
    for number in range(20)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, CLEAN_DOCS[1][1].replace(" ", "\n")),
    CLEAN_DOCS[2],
]
CONTAMINATED_DOCS = [(300, f"{generate_text(300, 200)} {LEAKED_TEXT}")]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = (
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + make_edge_case_rows()
    )
    sources = ["web", "web", "web", "books", None]
    docs_df = make_df(
        spark,
        f"{DOCS_SCHEMA}, source string",
        [(*row, sources[(row[0] or 0) % 5]) for row in rows],
    )
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    tables = {
        "documents": add_conflicting_columns(
            docs_df, "score", "predicted", "copy", "contaminated"
        ),
        "labels": make_df(spark, "doc_id bigint, quality int", labels),
        "benchmark": make_df(spark, "item_id bigint, text string", [(1, LEAKED_TEXT)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output_after_executor_loss(
    spark, corpus, lose_executor
):
    docs_df = input_df = queries.read(spark, corpus, "documents")
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        result_df = stage(spark, docs_df, corpus)
        lose_executor()
        docs_df = materialize(result_df)
        id_counts[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        )

    def get_regular_ids(stage_name):
        return sorted(
            doc_id
            for doc_id in id_counts[stage_name].elements()
            if doc_id is not None and doc_id >= 0
        )

    assert get_regular_ids("quality") == sorted(
        doc_id for doc_id, _ in CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert get_regular_ids("near_duplicates") == [*range(40), 300]
    assert get_regular_ids("decontamination") == [*range(40)]
    assert (
        set(id_counts["mixing"]) < set(id_counts["decontamination"])
        and max(id_counts["mixing"].values()) > 2
    )
    assert id_counts["sharding"] == id_counts["mixing"] and docs_df.columns == [
        *input_df.columns,
        "shard",
        "slot",
    ]
    assert_extra_columns_preserved(records(docs_df))
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus)
    ) == collect_sorted_rows(docs_df)


def test_cli_writes_clean_documents_partitioned_by_shard(
    spark, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main([corpus, f"{tmp_path}/shards", "--shards", "3"])
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    written_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/shards"), "shard", "doc_id"
    )
    shard_sizes = Counter(shard for shard, _ in written_rows).values()
    assert max(shard_sizes) - min(shard_sizes) <= 1
    assert {doc_id for _, doc_id in written_rows}.isdisjoint(
        doc_id for doc_id, _ in LOW_QUALITY_DOCS + CONTAMINATED_DOCS
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_empty_input(spark, corpus, stage):
    assert stage(
        spark, queries.read(spark, corpus, "documents").filter("false"), corpus
    ).isEmpty()
