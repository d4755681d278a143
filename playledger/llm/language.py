"""Language identification for multilingual texts.

Each word's likelihood under each language is computed from its byte trigrams. Expectation-maximisation (EM) then
estimates the language proportions of a text, and a language is included only if it improves the log-likelihood
by more than a penalty. This follows Lui, Lau and Baldwin (2014), with EM in place of sampling.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.frames import sanitize_text, with_scores
from playledger.llm.words import slice_by_bytes, split_alphabetic_words, trigram_buckets

UNDETERMINED = "und"
CELL_BITS = 16
# The model holds 2 ** CELL_BITS floats per language, so 64 MB at most.
MAX_LANGUAGES = 256
# Interpolation weight for smoothing each language's trigram distribution with the pooled distribution.
BACKOFF = 0.01
# Each byte appears in three trigrams, so multiplying their probabilities overcounts it about threefold.
TRIGRAM_WEIGHT = 1 / 3
TOLERANCE = 1e-3

_MIXTURE = pa.struct(
    {"languages": pa.list_(pa.string()), "proportions": pa.list_(pa.float64())}
)


class LanguageProfiles(NamedTuple):
    """The log-probability of each hashed trigram, with one column per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_profiles(
    labelled: DataFrame, language: str = "lang", text: str = "text"
) -> LanguageProfiles:
    """Fit trigram profiles on all texts with a language label. Counts are pre-aggregated within each task."""
    texts_df = labelled.select(
        F.col(language).cast("string").alias("language"),
        sanitize_text(text).alias("text"),
    )
    languages_df = (
        texts_df.select("language")
        .dropna()
        .distinct()
        .orderBy("language")
        .limit(MAX_LANGUAGES + 1)
    )
    languages = [row.language for row in languages_df.collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"column {language} names more than {MAX_LANGUAGES} languages")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for lang in batch["language"].unique().to_pylist():
                lang_idx = languages.index(lang)
                texts = batch["text"].filter(pc.equal(batch["language"], lang))
                counts[lang_idx] = sum(
                    map(_trigram_counts, slice_by_bytes(texts)), counts.get(lang_idx, 0)
                )
        for lang_idx, bucket_counts in counts.items():
            buckets = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "cell": buckets * len(languages) + lang_idx,
                    "occurrences": bucket_counts[buckets],
                }
            )

    partial_counts_df = texts_df.dropna().mapInArrow(
        count_trigrams, "cell long, occurrences double"
    )
    totals = (
        partial_counts_df.groupBy("cell")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    counts = np.zeros((2**CELL_BITS, len(languages)), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["occurrences"].to_numpy()
    observed_indices = np.flatnonzero(counts.any(axis=0))
    counts = counts[:, observed_indices]
    pooled = counts.sum(axis=1, keepdims=True) + 1
    probabilities = (1 - BACKOFF) * counts / counts.sum(
        axis=0
    ) + BACKOFF * pooled / pooled.sum()
    return LanguageProfiles(
        [languages[i] for i in observed_indices],
        np.ascontiguousarray(np.log(probabilities)),
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    penalty: float = 1.0,
    text: str = "text",
) -> DataFrame:
    """Add each text's detected `languages` and their word `proportions`, in descending order of proportion.

    `lang_pred` and `score` hold the top language and its proportion. Each additional language must improve the
    log-likelihood by `penalty` times the log of the word count. Ties are broken by language name.

    Texts that are null or contain no letters get "und", a score of 0 and no languages, as do all texts if the profiles
    are empty. Long texts are not truncated, duplicate rows are preserved, and empty input gives empty output. Only the
    text column is read; existing columns with the output names are overwritten.
    """

    def identify_batch(texts: pa.Array) -> pa.Table:
        mixtures = [
            mixture
            for chunk in slice_by_bytes(texts)
            for mixture in _estimate_language_mixtures(chunk, profiles, penalty)
        ]
        return pa.Table.from_struct_array(pa.array(mixtures, _MIXTURE))

    top_cols = {
        "lang_pred": F.coalesce(F.get("languages", 0), F.lit(UNDETERMINED)),
        "score": F.coalesce(F.get("proportions", 0), F.lit(0.0)),
    }
    scored_df = with_scores(
        docs.drop(*top_cols),
        text,
        identify_batch,
        "languages array<string>, proportions array<double>",
    )
    return scored_df.withColumns(top_cols)


def estimate_proportions(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the EM estimate of the mixing proportions and its log-likelihood. `likelihoods` has one row per word."""
    proportions = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    while True:
        previous = proportions
        proportions = (
            previous * ((1 / (likelihoods @ previous)) @ likelihoods) / len(likelihoods)
        )
        if np.abs(proportions - previous).max() < TOLERANCE:
            return proportions, np.log(likelihoods @ proportions).sum()


def select_languages(
    likelihoods: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the language indices with the best penalised likelihood and their proportions, largest first.

    Candidate sets start with the best single language and add the others in order of their proportion in the full
    mixture. The full mixture's likelihood is an upper bound for any subset, so the search stops early once that bound
    cannot offset the penalty for another language.
    """
    language_cost = penalty * math.log(len(likelihoods) + 1)
    monolingual_scores = np.ones(len(likelihoods)) @ np.log(likelihoods)
    full_proportions, upper_bound = estimate_proportions(likelihoods)
    full_proportions[monolingual_scores.argmax()] = np.inf
    ranked = np.argsort(-full_proportions, kind="stable")
    best_score = monolingual_scores.max()
    proportions = np.ones(1)
    for size in range(2, len(ranked) + 1):
        if upper_bound - language_cost * (size - 1) <= best_score:
            break
        candidate_proportions, log_likelihood = estimate_proportions(
            likelihoods[:, ranked[:size]]
        )
        if log_likelihood - language_cost * (size - 1) > best_score:
            best_score = log_likelihood - language_cost * (size - 1)
            proportions = candidate_proportions
    order = np.argsort(-proportions, kind="stable")
    return ranked[order], proportions[order] / proportions.sum()


def _has_letter(words: pa.StringArray) -> np.ndarray:
    """Return a mask of words containing a letter. Most are purely alphabetic, so the regex only runs on the rest."""
    mask = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
    mask[~mask] = pc.match_substring_regex(words.filter(~mask), r"\pL").to_numpy(
        zero_copy_only=False
    )
    return mask


def _trigram_counts(texts: pa.StringArray) -> np.ndarray:
    words = split_alphabetic_words(texts)
    buckets, offsets = trigram_buckets(words.spellings, CELL_BITS)
    word_counts = np.bincount(words.ids, minlength=len(words.spellings)) * _has_letter(
        words.spellings
    )
    return np.bincount(
        buckets, np.repeat(word_counts, np.diff(offsets)), 2**CELL_BITS
    ).astype(np.float64)


def _estimate_language_mixtures(
    texts: pa.StringArray, profiles: LanguageProfiles, penalty: float
) -> Iterator[tuple[list, list]]:
    words = split_alphabetic_words(texts)
    buckets, offsets = trigram_buckets(words.spellings, CELL_BITS)
    log_prob_sums = np.add.reduceat(
        profiles.log_probabilities.take(buckets, axis=0), offsets[:-1]
    )
    log_likelihoods = TRIGRAM_WEIGHT * log_prob_sums.astype(np.float64)
    # Only ratios between languages matter. The floor prevents a single outlier word from ruling out a language.
    likelihoods = np.exp(
        np.maximum(
            log_likelihoods
            - log_likelihoods.max(axis=1, keepdims=True, initial=-np.inf),
            -12,
        )
    )
    is_informative = _has_letter(words.spellings) & bool(profiles.languages)
    for start, end in pairwise(words.bounds):
        ids = words.ids[start:end]
        if len(ids := ids[is_informative[ids]]):
            lang_indices, proportions = select_languages(
                likelihoods.take(ids, axis=0), penalty
            )
            yield [profiles.languages[i] for i in lang_indices], proportions.tolist()
        else:
            yield [], []
