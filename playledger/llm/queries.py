"""Production configurations of the LLM data operators, mostly as functions of `(spark, corpus)`.

A corpus is a directory with the Parquet datasets `documents`, `labels`, `benchmark`, `pages` and `embeddings`.
Models are trained on a subset of the documents; the rest are flagged as `held_out` for unbiased evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm import (
    decontamination,
    embeddings,
    language,
    language_model,
    mixing,
    quality,
    sharding,
    simhash,
    toxicity,
    urls,
)
from playledger.llm.samples import LabelledCorpus
from playledger.scratch import new_folder
from playledger.sources.archive import archive_path

SHARDS = 24
MIXING_TEMPERATURE = 2.0
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
COSINE_THRESHOLD = 0.93
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
URL_RULES = {
    "com/": urls.ALLOW,
    "example.com/en/": urls.BLOCK,
    "www.example.com/en/": urls.ALLOW,
    "net/es/": urls.BLOCK,
    "net/fr/": urls.BLOCK,
}


def read(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read the named Parquet dataset from the corpus."""
    return spark.read.parquet(archive_path(corpus, name))


def held_out(num_folds: int, fold: int) -> Column:
    """Flag rows assigned to `fold` by the CRC-32 of `doc_id` as a string. Rows with a null ID are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def quality_index(spark: SparkSession, corpus: str) -> quality.QualityIndex:
    """Fit the nearest-neighbour quality index on four fifths of the labelled documents."""
    labels = read(spark, corpus, "labels").filter(~held_out(5, 0))
    return quality.fit_quality_index(
        LabelledCorpus(read(spark, corpus, "documents"), labels, "quality")
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's primary language and language mix, training on three quarters of the documents."""
    docs = read(spark, corpus, "documents")
    predictions = language.identify_languages(
        docs, language.fit_language_profiles(docs.filter(~held_out(4, 2)))
    )
    return predictions.select(
        "doc_id", held_out(4, 2), "lang_pred", "score", "languages", "proportions"
    )


def document_shards(spark: SparkSession, corpus: str) -> DataFrame:
    """Write documents to shuffled shards of equal row counts and return a manifest. Null text counts as 0 bytes."""
    written = sharding.write_shards(
        read(spark, corpus, "documents"), new_folder(spark, "shards"), SHARDS
    )
    return written.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L as size",
        "crc32(coalesce(text, '')) as text_crc32",
        "'rows' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
    )


def document_toxicity(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read(spark, corpus, "documents")
    labels = read(spark, corpus, "labels").filter(~held_out(3, 1))
    model = toxicity.fit_toxicity_model(LabelledCorpus(docs, labels, "toxic"))
    scored = toxicity.score_toxicity(docs, model, TOXICITY_THRESHOLD)
    return scored.select("doc_id", held_out(3, 1), "score", "predicted")


def document_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's quality by nearest-neighbour voting over `quality_index`."""
    scored = quality.score_quality(
        read(spark, corpus, "documents"),
        quality_index(spark, corpus),
        QUALITY_THRESHOLD,
    )
    return scored.select("doc_id", held_out(5, 0), "score", "predicted")


def document_likelihoods(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute each document's log10 probability under a language model and unigram baseline fit on 6/7 of the data."""
    docs = read(spark, corpus, "documents").select("doc_id", "text")
    model = language_model.fit_language_model(docs.filter(~held_out(7, 2)))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    scored = language_model.score_texts(docs, model)
    return scored.select(
        "doc_id",
        held_out(7, 2),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and locate the longest match in each."""
    docs = read(spark, corpus, "documents").select("doc_id", "text")
    return decontamination.flag_contamination(
        docs, read(spark, corpus, "benchmark")
    ).drop("text")


def near_duplicate_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum document ID in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read(spark, corpus, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def classify_pages(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to a tree model.

    A corpus has no labelled URLs, so the caller must supply them.
    """
    classified = urls.classify_urls(
        pages.select("page_id", "url"), urls.fit_url_model(labelled_urls), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def near_duplicate_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each vector's near-duplicate links and group among vectors with the same label."""
    return embeddings.near_duplicate_vectors(
        read(spark, corpus, "embeddings"), COSINE_THRESHOLD, within="label"
    )


def source_mixture(spark: SparkSession, corpus: str) -> DataFrame:
    """Build one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mixing.mix_sources(
        read(spark, corpus, "documents"), temperature=MIXING_TEMPERATURE
    )
