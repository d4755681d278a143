import pytest
from pyspark.sql import functions as F

from playledger.llm import frames
from playledger.llm.frames import (
    sample_by_hash,
    bloom_filter_rows,
    hash_to_unit_interval,
)


@pytest.mark.parametrize("filter_rows, most_others", [(2**21, 200), (256, 5000)])
def test_bloom_filter_keeps_all_keys_with_few_false_positives(
    spark, monkeypatch, filter_rows, most_others
):
    monkeypatch.setattr(frames, "FILTER_ROWS", filter_rows)
    filtered_df = bloom_filter_rows(
        spark.range(100_000), spark.range(0, 100_000, 50), "id", 2000
    )
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") % 50 == 0), F.count_if(F.col("id") % 50 != 0)
    ).first()
    assert true_positives == 2000 and false_positives < most_others


@pytest.mark.parametrize("limit", [1, 500, 20_000])
def test_sample_by_hash_matches_full_sort(spark, limit):
    df = spark.range(30_000).selectExpr("id % 10000 as id")
    expected_df = (
        df.distinct()
        .orderBy(hash_to_unit_interval(F.xxhash64(F.lit(7), "id")))
        .limit(limit)
    )
    assert (
        sample_by_hash(df, "id", 10_000, limit, seed=7).collect()
        == expected_df.collect()
    )
