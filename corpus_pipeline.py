"""Build shuffled training shards from a raw corpus: filter, deduplicate, decontaminate, mix and shard.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Each result is
materialized to shared storage, so losing an executor only requires recomputing the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm import decontamination, mixing, quality, queries, sharding, simhash
from playledger.scratch import materialize
from playledger.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the nearest-neighbour classifier predicts to be low quality."""
    records = docs.select("text", F.struct("*").alias("record"))
    scored = quality.score_quality(
        records, queries.quality_index(spark, sf_dir), queries.QUALITY_THRESHOLD
    )
    return scored.filter("predicted = 1").select("record.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near-duplicates, identified by SimHash fingerprint."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Repeated documents keep their original id."""
    records = docs.select("source", F.struct("*").alias("record"))
    return mixing.mix_sources(records, temperature=queries.MIXING_TEMPERATURE).select(
        "record.*"
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents and assign each a `shard` and a position (`slot`) within it."""
    return sharding.shuffle_into_shards(docs, queries.SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the corpus and return the resulting documents."""
    return _apply_stages(STAGES, spark, sf_dir)


def write_training_shards(
    spark: SparkSession, corpus: str, path: str, shards: int = queries.SHARDS
) -> DataFrame:
    """Run the pipeline and write one subdirectory per shard under `path`, which must not exist yet."""
    return sharding.write_shards(
        _apply_stages(STAGES[:-1], spark, corpus), path, shards
    )


def _apply_stages(stages: list, spark: SparkSession, corpus: str) -> DataFrame:
    docs = queries.read(spark, corpus, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, corpus))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into shuffled training shards."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the shards; it must not exist yet")
    parser.add_argument(
        "--shards",
        type=int,
        default=queries.SHARDS,
        help="how many (default: %(default)s)",
    )
    options = parser.parse_args(argv)
    written_docs = write_training_shards(
        build_session(), options.corpus, options.output, options.shards
    )
    print(
        f"{written_docs.count()} documents in {options.shards} shards under {options.output}"
    )


if __name__ == "__main__":
    main()
