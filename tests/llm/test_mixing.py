import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playledger.llm import queries, tickets
from playledger.llm.mixing import mix_sources, poisson_table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    records,
    add_conflicting_columns,
)


def sources(spark, partitions=3):
    """Build a DataFrame of documents by source: 6,000 web, 2,500 books, 400 null and 100 spam."""
    source_expr = "case when id < 6000 then 'web' when id < 8500 then 'books' when id >= 8900 then 'spam' end as source"
    return spark.range(9000, numPartitions=partitions).selectExpr(
        "id as doc_id", source_expr
    )


@pytest.mark.parametrize("mean", [1e-9, 0.3, 7, 2500, 1e6])
def test_poisson_table_has_expected_mean_and_variance(mean):
    table = poisson_table(mean)
    probabilities = np.diff(table["cumulative"], prepend=0)
    counts = table["fewest"] + np.arange(len(probabilities))
    assert [
        probabilities @ counts,
        probabilities @ (counts - mean) ** 2,
    ] == pytest.approx([mean, mean], rel=1e-5)


def test_poisson_sampling_matches_source_weights_and_shuffles_deterministically(spark):
    weights = {"web": 2, "books": 5, None: 2, "absent": 50}
    mixed_rows = records(mix_sources(sources(spark), weights))
    source_counts = Counter(row["source"] for row in mixed_rows)
    assert source_counts == pytest.approx(
        {"web": 2000, "books": 5000, None: 2000}, rel=0.07
    )

    copy_counts = Counter(row["doc_id"] for row in mixed_rows)
    assert len({(row["doc_id"], row["copy"]) for row in mixed_rows}) == len(mixed_rows)
    assert all(
        row["copy"] < row["copies"] == copy_counts[row["doc_id"]] for row in mixed_rows
    )
    book_copy_histogram = Counter(copy_counts[doc_id] for doc_id in range(6000, 8500))
    for count in range(6):
        assert book_copy_histogram[count] / 2500 == pytest.approx(
            2**count / math.factorial(count) / math.e**2, abs=0.025
        )

    keys = [row["shuffle_key"] for row in mixed_rows]
    assert (
        keys == sorted(keys)
        and abs(np.corrcoef(keys, [row["doc_id"] for row in mixed_rows])[0, 1]) < 0.05
    )
    assert records(mix_sources(sources(spark, partitions=7), weights)) == mixed_rows


def test_weights_apply_to_token_counts_over_multiple_epochs(spark):
    token_count = F.when(F.col("source") == "books", 10).when(
        F.col("source") == "web", 1
    )
    mixed_df = mix_sources(
        sources(spark), {"web": 1, "books": 1, "spam": 1}, epochs=2, size=token_count
    )
    tokens_by_source = dict(
        mixed_df.groupBy("source").agg(F.sum(token_count)).collect()
    )
    assert tokens_by_source == pytest.approx({"web": 31_000, "books": 31_000}, rel=0.06)


def test_samples_duplicates_independently_and_upsamples_small_source_in_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(tickets, "COPIES_PER_TASK", 500)
    docs_df = spark.range(4001).selectExpr("if(id = 0, 'tiny', 'repeated') as source")
    mixed_rows = records(mix_sources(docs_df, {"tiny": 1, "repeated": 1}))
    assert Counter(row["source"] for row in mixed_rows) == pytest.approx(
        {"tiny": 2000, "repeated": 2000}, rel=0.08
    )
    tiny_rows = [row for row in mixed_rows if row["source"] == "tiny"]
    assert sorted(row["copy"] for row in tiny_rows) == list(
        range(tiny_rows[0]["copies"])
    )


def test_handles_edge_case_rows(spark):
    docs_df = add_conflicting_columns(
        make_docs_df(spark, make_edge_case_rows()), "source", "copy", "copies", "rate"
    )
    mixed_rows = records(mix_sources(docs_df, epochs=12))
    assert {(row["doc_id"], row["text"]) for row in mixed_rows} == set(
        make_edge_case_rows()
    )
    assert all(row["rate"] == pytest.approx(12) for row in mixed_rows)
    assert_extra_columns_preserved(mixed_rows)


def test_handles_empty_input_and_zero_weights_and_rejects_negative_weights(spark):
    assert mix_sources(sources(spark).filter("false")).isEmpty()
    assert mix_sources(sources(spark), {"web": 0}).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(sources(spark), {"web": -1})


def test_default_weight_is_square_root_of_source_size(spark, tmp_path):
    sources(spark).write.parquet(f"{tmp_path}/documents.parquet")
    sizes = {"web": 6000, "books": 2500, None: 400, "spam": 100}
    expected = {
        name: 9000 / math.sqrt(size) / sum(map(math.sqrt, sizes.values()))
        for name, size in sizes.items()
    }
    mixed_df = queries.source_mixture(spark, str(tmp_path))
    assert dict(
        mixed_df.select("source", "rate").distinct().collect()
    ) == pytest.approx(expected)
