"""Size-limited sampling of labelled texts for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.frames import sample_by_hash, sanitize_text, text_digest
from playledger.operators.joins import join_summary
from playledger.scratch import materialize_with_metrics


class LabelledCorpus(NamedTuple):
    """Documents and 0/1 labels for a subset of them, in the column named by `label`. Both may be the same DataFrame."""

    docs: DataFrame
    labels: DataFrame
    label: str
    key: str = "doc_id"
    text: str = "text"


class Sample(NamedTuple):
    """Distinct texts with their labels and sample weights (the number of labelled texts each represents)."""

    texts: pa.StringArray
    labels: np.ndarray
    weights: np.ndarray


def draw_sample(
    corpus: LabelledCorpus,
    max_texts: int,
    max_bytes: int,
    seed: int,
    balanced: bool = False,
) -> Sample:
    """Sample untruncated labelled texts by hash, up to a total of `max_texts` and `max_bytes`.

    Texts are deduplicated and take their majority label, 0 on a tie. Null text is treated as empty; null labels and
    keys are ignored. If `balanced`, each class gets half of each limit. Sampling runs on digests, so only the
    selected texts are shuffled and the result is independent of the input partitioning.
    """
    key = F.col(corpus.key).alias("id")
    texts = corpus.docs.select(key, sanitize_text(corpus.text).alias("text"))
    labels = (
        corpus.labels.groupBy(key)
        .agg(F.avg(F.col(corpus.label).cast("int")).alias("label"))
        .dropna()
    )
    digests = texts.select(
        "id", text_digest("text").alias("digest"), F.octet_length("text").alias("bytes")
    )
    candidates, counts = materialize_with_metrics(
        join_summary(digests, labels, "id")
        .groupBy("digest", "bytes")
        .agg((F.avg("label") > 0.5).alias("label"), F.min("id").alias("id")),
        positive=F.count_if("label"),
        negative=F.count_if(~F.col("label")),
    )
    class_counts = {"label": counts["positive"], "not label": counts["negative"]}
    strata = class_counts if balanced else {"true": sum(class_counts.values())}
    sampled = pa.concat_tables(
        _sample_candidates(
            candidates.filter(stratum),
            size,
            max_texts // len(strata),
            max_bytes // len(strata),
            seed,
        )
        for stratum, size in strata.items()
    ).sort_by("digest")

    sampled_keys = F.broadcast(
        texts.sparkSession.createDataFrame(sampled.select(["id", "digest"]))
    )
    matched = (
        texts.join(sampled_keys, "id")
        .filter(text_digest("text") == F.col("digest"))
        .select("digest", "text")
    )
    sorted_texts = (
        matched.distinct()
        .toArrow()
        .sort_by("digest")["text"]
        .cast(pa.string())
        .combine_chunks()
    )
    return Sample(
        sorted_texts,
        *(sampled[name].to_numpy().astype(np.float32) for name in ("label", "weight"))
    )


def _sample_candidates(
    candidates: DataFrame, population: int, max_texts: int, max_bytes: int, seed: int
) -> pa.Table:
    eligible = candidates.filter(F.col("bytes") <= max_bytes)
    hash_sample = sample_by_hash(
        eligible, "digest", population, max_texts, seed
    ).toArrow()
    sampled = hash_sample.filter(
        np.cumsum(hash_sample["bytes"].to_numpy()) <= max_bytes
    )
    return sampled.append_column(
        "weight", [np.full(len(sampled), population / max(len(sampled), 1))]
    )
