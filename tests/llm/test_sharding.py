from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from playledger.llm import frames, queries, tickets
from playledger.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    records,
    add_conflicting_columns,
)


def assert_shards_balanced_and_contiguous(rows, num_shards):
    sizes = [
        len(rows) // num_shards + (shard < len(rows) % num_shards)
        for shard in range(num_shards)
    ]
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


def test_fisher_yates_generates_uniform_permutations():
    rng = np.random.default_rng(1)
    permutation_counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(12_000))
    assert (
        len(permutation_counts) == 24
        and 400
        < min(permutation_counts.values())
        <= max(permutation_counts.values())
        < 600
    )
    assert fisher_yates(0, rng) == []


def test_writes_each_row_once_in_slot_order(spark, tmp_path):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, 20)) for doc_id in range(100)
    ]
    docs_df = add_conflicting_columns(make_docs_df(spark, rows), "shard", "slot")
    docs_df = docs_df.withColumn("tags", F.create_map(F.lit("id"), "doc_id"))
    written_rows = records(
        write_shards(docs_df, f"{tmp_path}/shards", shards=5, bucket_bytes=60_000)
    )
    assert Counter((row["doc_id"], row["text"]) for row in written_rows) == Counter(
        rows
    )
    assert all(row["tags"] == [("id", row["doc_id"])] for row in written_rows)
    assert_shards_balanced_and_contiguous(written_rows, 5)
    assert_extra_columns_preserved(written_rows)
    for file in Path(tmp_path, "shards").glob("shard=*/*.parquet"):
        assert (np.diff(pq.ParquetFile(file).read(["slot"])["slot"]) == 1).all()
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs_df, f"{tmp_path}/shards", shards=5)


def test_shuffle_order_is_random_and_depends_on_seed_not_partitioning(spark):
    def get_shuffled_ids(num_partitions, seed):
        sharded_df = shuffle_into_shards(
            spark.range(2000, numPartitions=num_partitions), 3, seed
        )
        return [
            row_id
            for *_, row_id in collect_sorted_rows(sharded_df, "shard", "slot", "id")
        ]

    baseline = get_shuffled_ids(1, seed=1)
    assert baseline == get_shuffled_ids(5, seed=1)
    assert all(
        abs(np.corrcoef(baseline, other)[0, 1]) < 0.1
        for other in (range(2000), get_shuffled_ids(1, seed=-2))
    )


def test_skewed_duplicate_rows_are_distributed_across_shards(spark, monkeypatch):
    monkeypatch.setattr(tickets, "COPIES_PER_TASK", 300)
    monkeypatch.setattr(frames, "MAX_TASKS", 3)
    sharded_rows = records(
        shuffle_into_shards(
            spark.range(3000).selectExpr("if(id % 3 = 0, null, id) as id"), 4
        )
    )
    assert_shards_balanced_and_contiguous(sharded_rows, 4)
    duplicates_by_shard = Counter(
        row["shard"] for row in sharded_rows if row["id"] is None
    )
    assert duplicates_by_shard.total() == 1000 and all(
        200 < duplicates_by_shard[shard] < 300 for shard in range(4)
    )


@pytest.mark.parametrize("rows", [0, 2])
def test_fewer_rows_than_shards(spark, rows):
    sharded_rows = records(shuffle_into_shards(spark.range(rows), 4))
    assert len(sharded_rows) == rows
    assert_shards_balanced_and_contiguous(sharded_rows, 4)


def test_shard_manifest_matches_input_documents(spark, small_archive):
    manifest_df = queries.document_shards(spark, small_archive)
    docs_df = queries.read(spark, small_archive, "documents")
    expected_df = docs_df.selectExpr("doc_id", "octet_length(text) + 8", "crc32(text)")
    assert collect_sorted_rows(
        manifest_df, "doc_id", "size", "text_crc32"
    ) == collect_sorted_rows(expected_df)
    assert_shards_balanced_and_contiguous(records(manifest_df), queries.SHARDS)
