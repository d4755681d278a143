"""Text quality scoring by k-nearest-neighbour voting in a latent semantic analysis (LSA) space.

Each text is a bag of hashed words and style features. A style feature combines a word's shape with its repetition
type, so it detects low-quality text regardless of vocabulary. The space comes from a truncated singular value
decomposition of the labelled texts' TF-IDF matrix (Deerwester et al., 1990).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.frames import with_scores
from playledger.llm.samples import LabelledCorpus, Sample, draw_sample
from playledger.llm.words import (
    TokenizedTexts,
    slice_by_bytes,
    splitmix64,
    split_words,
    utf8_bytes,
    word_hashes,
)

WORD_HASH_BUCKETS = 1024
# Binned counts of uppercase letters (0, 1, 2+), lowercase letters (0, 1+), digits (0, 1+) and symbols (0, 1, 2+).
NUM_WORD_SHAPES = 3 * 2 * 2 * 3
# A word is new, completes a word trigram seen earlier in the text, or repeats the previous word.
NUM_REPETITION_TYPES = 3
WORD_WEIGHT = 0.5
TEXTS_PER_BLOCK = 256


class QualityIndex(NamedTuple):
    """The labelled texts as unit `vectors`, with the IDF weights and LSA components needed to embed new texts."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.StringArray) -> np.ndarray:
        return _normalize_rows(
            _tf_idf(_term_counts(texts), self.rarity).astype(np.float64) @ self.axes
        )

    def vote(
        self, vectors: np.ndarray, neighbours: int, sharpness: float
    ) -> np.ndarray:
        """Return the nearest neighbours' mean label, weighted by cosine ** `sharpness`, using brute-force search."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        cosines = (vectors @ self.vectors.T).round(9)
        kth = max(len(self.labels) - neighbours, 0)
        rows, cols = np.nonzero(
            (cosines >= np.partition(cosines, kth, axis=1)[:, [kth]]) & (cosines > 0)
        )
        weights = (cosines[rows, cols] / cosines.max(axis=1)[rows]) ** sharpness
        votes, total = (
            np.bincount(rows, values, len(vectors))
            for values in (weights * self.labels[cols], weights)
        )
        return np.divide(
            votes,
            total,
            out=np.full(len(vectors), float(self.labels.mean())),
            where=total > 0,
        )


def fit_quality_index(
    labelled: LabelledCorpus,
    dimensions: int = 32,
    max_texts: int = 4096,
    max_bytes: int = 32 * 2**20,
    seed: int = 0,
) -> QualityIndex:
    """Build an index from a sample, capped at `max_texts` texts and `max_bytes` to limit the broadcast size."""
    return index_sample(draw_sample(labelled, max_texts, max_bytes, seed), dimensions)


def index_sample(sample: Sample, dimensions: int) -> QualityIndex:
    """Compute the sample's top `dimensions` LSA components and project its texts onto them."""
    counts = np.vstack(
        [_term_counts(block) for block in _split_into_blocks(sample.texts)]
    )
    idf = (
        1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    ).astype(np.float32)
    tf_idf = _tf_idf(counts, idf)
    eigenvalues, components = np.linalg.eigh((tf_idf.T @ tf_idf).astype(np.float64))
    components = components[:, eigenvalues > 1e-4][:, -dimensions:]
    return QualityIndex(
        idf, components, _normalize_rows(tf_idf @ components), sample.labels
    )


def score_quality(
    docs: DataFrame,
    index: QualityIndex,
    threshold: float = 0.5,
    neighbours: int = 25,
    sharpness: float = 16.0,
    text: str = "text",
) -> DataFrame:
    """Add a quality `score` from 0 to 1, and `predicted`, which is 1 if the score is at least `threshold`, else 0.

    Labelled texts tied with the k-th nearest neighbour all vote. Texts that are null, blank or have no similar labelled
    text get the mean label, or 0.5 if the index is empty. Long texts are not truncated, duplicate rows are preserved,
    and empty input gives empty output. Only the text column is read; existing columns with the output names are
    overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Table:
        scores = [
            index.vote(index.embed(block), neighbours, sharpness)
            for block in _split_into_blocks(texts)
        ]
        return pa.table({"score": np.concatenate(scores).clip(0, 1)})

    scored_df = with_scores(docs.drop("predicted"), text, score_batch, "score double")
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _split_into_blocks(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Yield blocks of consecutive texts, limited by both byte size and row count."""
    for chunk in slice_by_bytes(texts):
        yield from (
            chunk[start : start + TEXTS_PER_BLOCK]
            for start in range(0, max(len(chunk), 1), TEXTS_PER_BLOCK)
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequency, scaling word and style features each to a fixed L2 norm."""
    weights = np.sqrt(counts) * idf
    return np.hstack(
        [
            WORD_WEIGHT * _normalize_rows(weights[:, :WORD_HASH_BUCKETS]),
            _normalize_rows(weights[:, WORD_HASH_BUCKETS:]),
        ]
    )


def _term_counts(texts: pa.StringArray) -> np.ndarray:
    """Return one row per text, with its hashed word counts followed by its style feature counts."""
    words = split_words(texts)
    text_ids = words.owners
    buckets = (word_hashes(pc.ascii_lower(words.spellings)) % WORD_HASH_BUCKETS).astype(
        np.intp
    )[words.ids]
    styles = _word_shapes(words.spellings)[
        words.ids
    ] * NUM_REPETITION_TYPES + _repetition_types(words, text_ids)

    def count_per_text(term_ids: np.ndarray, num_terms: int) -> np.ndarray:
        return np.bincount(
            text_ids * num_terms + term_ids, minlength=words.texts * num_terms
        ).reshape(-1, num_terms)

    return np.hstack(
        [
            count_per_text(buckets, WORD_HASH_BUCKETS),
            count_per_text(styles, NUM_WORD_SHAPES * NUM_REPETITION_TYPES),
        ],
        dtype=np.float32,
    )


def _word_shapes(words: pa.StringArray) -> np.ndarray:
    data, offsets = utf8_bytes(words)

    def count_in_range(low: int, high: int) -> np.ndarray:
        return np.add.reduceat(
            (data >= low) & (data <= high), offsets[:-1], dtype=np.int32
        )

    uppercase = count_in_range(ord("A"), ord("Z"))
    digits = count_in_range(ord("0"), ord("9"))
    lowercase = count_in_range(ord("a"), ord("z"))
    non_ascii = count_in_range(128, 255)
    symbols = np.diff(offsets) - uppercase - digits - lowercase - non_ascii
    has_lowercase = (lowercase > 0) | (non_ascii > 0) & (uppercase < 2)
    return np.ravel_multi_index(
        [uppercase, has_lowercase, digits, symbols], (3, 2, 2, 3), mode="clip"
    )


def _repetition_types(words: TokenizedTexts, text_ids: np.ndarray) -> np.ndarray:
    ids = words.ids.astype(np.int64)
    positions = np.arange(len(ids)) - words.bounds[text_ids]
    lag1_ids, lag2_ids = (
        np.where(positions >= lag, np.roll(ids, lag), -1) for lag in (1, 2)
    )
    trigrams = splitmix64(
        splitmix64(text_ids << 32 | ids)
        + ((lag1_ids << 32) + lag2_ids).astype(np.uint64)
    )
    # Dictionary codes follow first-occurrence order, so a code that does not exceed the running maximum is a repeat.
    codes = pa.array(trigrams).dictionary_encode().indices.to_numpy()
    seen = codes <= np.maximum.accumulate(np.r_[-1, codes])[:-1]
    return np.where(ids == lag1_ids, 2, seen)
