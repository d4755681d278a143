"""Text scoring with a gated recurrent language model trained on the full corpus.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. The network predicts symbols:
the most frequent words get a dedicated symbol, while the rest share symbols by prefix hash and split that symbol's
probability in proportion to their add-one counts. Every word therefore has a probability, and the vocabulary can
scale with the corpus: it stays in a DataFrame, and only the frequent words are broadcast.

Training uses iterative parameter mixing (McDonald et al., 2010). The corpus is split into shards, which are processed
in a few rounds of increasing size. Every shard in a round starts from the previous round's averaged parameters.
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

from playledger.llm.frames import (
    quoted_col,
    group_by_partition_id,
    sanitize_text,
    with_scores,
)
from playledger.llm.next_symbol import (
    END,
    SYMBOLS,
    initial_parameters,
    log_likelihoods,
    train,
)
from playledger.llm.recurrent import Parameters
from playledger.llm.words import (
    TokenizedTexts,
    slice_by_bytes,
    split_words,
    trigram_buckets,
)
from playledger.scratch import materialize, materialize_with_metrics

# A word is broadcast if its frequency exceeds 1 / FREQUENT_ONE_IN, capping the broadcast at that many words (50 MB).
FREQUENT_ONE_IN, FREQUENT_BYTES = 2**20, 32
SHARED_SYMBOL_BITS = 9
DEDICATED_SYMBOLS = SYMBOLS - 2**SHARED_SYMBOL_BITS

TOKENS_PER_SHARD = 2**21
TRAINING_ROUNDS = 3
LEARNING_RATE = 0.02
SLICE_BYTES = 2**22

OUTPUT_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
_PARTIAL_SCORE_SCHEMA = "n_tokens long, known long, log_counts double, rare array<string>, log_per_count double"


class Vocabulary(NamedTuple):
    """The frequent words and their counts, in descending order of count."""

    words: pa.StringArray
    counts: np.ndarray

    def encode(
        self, texts: pa.StringArray
    ) -> tuple[pa.ListArray, TokenizedTexts, np.ndarray]:
        """Return the symbol sequences, the tokenized texts, and each distinct word's count (0 if not frequent)."""
        words = split_words(pc.ascii_lower(texts))
        ranks = (
            pc.index_in(words.spellings, value_set=self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        is_dedicated = ranks < min(len(self.words), DEDICATED_SYMBOLS - 1)
        symbols = np.where(
            is_dedicated, END + 1 + ranks, _shared_symbols(words.spellings)
        ).astype(np.int16)
        terminated_symbols = np.insert(symbols[words.ids], words.bounds[1:], END)
        offsets = (words.bounds + np.arange(words.texts + 1)).astype(np.int32)
        return (
            pa.ListArray.from_arrays(offsets, terminated_symbols),
            words,
            np.append(self.counts, 0)[ranks],
        )


class LanguageModel(NamedTuple):
    """Network parameters and corpus statistics. `tokens` and `distinct_tokens` include the end token."""

    parameters: Parameters
    # Sum of add-one word counts per symbol. Shared symbols get an extra 1 to cover unseen words.
    masses: np.ndarray
    lexicon: Vocabulary
    # The `word` and `count` of every word that is not in `lexicon`.
    rare_words: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    seed: int = 0,
    frequent_one_in: int = FREQUENT_ONE_IN,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> LanguageModel:
    """Count tokens across all texts and train the network on the deduplicated texts. Nulls are treated as empty.

    The model is independent of the input partitioning. Empty input gives an empty vocabulary.
    """
    texts_df = docs.select(sanitize_text(text).alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        _count_words, "word string, symbol short, count long"
    )
    counts_df, totals = materialize_with_metrics(
        partial_counts_df.groupBy("word", "symbol").agg(F.sum("count").alias("count")),
        texts=F.expr("coalesce(sum(if(word = '', count, 0)), 0)"),
        tokens=F.expr("coalesce(sum(count), 0)"),
        distinct_tokens=F.count("*"),
    )
    is_short_word = F.octet_length("word").between(1, FREQUENT_BYTES)
    is_frequent = is_short_word & (F.col("count") > totals["tokens"] // frequent_one_in)
    frequent = (
        counts_df.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    vocab = Vocabulary(
        frequent["word"].cast(pa.string()).combine_chunks(),
        frequent["count"].to_numpy(),
    )
    masses = _symbol_masses(counts_df, frequent.slice(0, DEDICATED_SYMBOLS - 1))

    parameters = initial_parameters(masses, np.random.default_rng(seed % 2**64))
    num_shards = math.ceil(totals["tokens"] / tokens_per_shard)
    round_ends = (
        sorted(
            {
                round(num_shards ** (i / (TRAINING_ROUNDS - 1)))
                for i in range(TRAINING_ROUNDS)
            }
        )
        if num_shards
        else []
    )
    for start, end in pairwise([0, *round_ends]):
        in_round = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(num_shards)).between(
            start, end - 1
        )
        parameters = _train_round(
            texts_df.filter(in_round), end - start, vocab, parameters
        )
    return LanguageModel(
        parameters,
        masses,
        vocab,
        counts_df.filter(~is_frequent).drop("symbol"),
        **totals,
    )


def score_texts(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add each text's log10 probability as `score` and drop the text column.

    Also adds `n_tokens`, `n_known` (the number of tokens seen in training) and `base_score`, an add-one unigram
    baseline: log10((count + 1) / (tokens + distinct tokens + 1)), summed over the text.

    A null or blank text consists of just the end token. A long text is scored as one sequence with no state reset.
    Duplicate rows are preserved, and empty input gives empty output. Only the text column is read; existing columns
    with the output names are overwritten.
    """
    aliases = {
        f"other_{i}": name
        for i, name in enumerate(docs.drop(text, *OUTPUT_COLUMNS).columns)
    }
    input_df = docs.select(
        F.col(text).alias("text"),
        *(quoted_col(name).alias(alias) for alias, name in aliases.items()),
    )
    scorer = _PartialScorer(
        model.parameters, model.lexicon, np.log10(model.masses.clip(1)), model.texts
    )
    partial_scores_df = with_scores(
        input_df, "text", scorer.read, _PARTIAL_SCORE_SCHEMA
    ).drop("text")
    scored_df = materialize(
        partial_scores_df.withColumn("row", F.monotonically_increasing_id())
    )
    rare_stats_df = (
        scored_df.select("row", F.explode("rare").alias("word"))
        .join(model.rare_words, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
    )
    log_counts = F.expr("log_counts + coalesce(rare_log_counts, 0)")
    return scored_df.join(rare_stats_df, "row", "left").select(
        *(F.col(alias).alias(name) for alias, name in aliases.items()),
        "n_tokens",
        F.expr("known + coalesce(rare_known, 0) as n_known"),
        (
            log_counts
            - F.col("n_tokens") * math.log10(model.tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        (log_counts + F.col("log_per_count")).alias("score"),
    )


class _PartialScorer(NamedTuple):
    """The part of the model that is sent to executors.

    A token's probability is its add-one count times its symbol's probability per count. Tasks can compute the second
    factor for all tokens, and the first for all but the `rare` words, which they emit for a later lookup join.
    """

    parameters: Parameters
    lexicon: Vocabulary
    log_masses: np.ndarray
    end_count: int

    def read(self, texts: pa.Array) -> pa.Table:
        token_stats = pa.concat_tables(
            map(self._count, slice_by_bytes(texts, SLICE_BYTES))
        )
        sequences = token_stats["symbols"].combine_chunks()
        symbols = sequences.values.to_numpy()
        offsets = sequences.offsets.to_numpy()
        log_masses = [
            self.log_masses[symbols[start:end]].sum()
            for start, end in pairwise(offsets)
        ]
        log_per_count = (
            log_likelihoods(self.parameters, symbols, offsets) / math.log(10)
            - log_masses
        )
        return token_stats.drop_columns("symbols").append_column(
            "log_per_count", [log_per_count]
        )

    def _count(self, texts: pa.StringArray) -> pa.Table:
        symbols, words, counts = self.lexicon.encode(texts)
        rare_idx = np.flatnonzero((counts == 0)[words.ids])
        rare_offsets = np.searchsorted(rare_idx, words.bounds)
        log_counts = np.bincount(
            words.owners, np.log10(counts + 1)[words.ids], words.texts
        )
        return pa.table(
            {
                "symbols": symbols,
                "n_tokens": np.diff(words.bounds) + 1,
                "known": np.diff(words.bounds)
                - np.diff(rare_offsets)
                + (self.end_count > 0),
                "log_counts": log_counts + math.log10(self.end_count + 1),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets.astype(np.int32),
                    words.spellings.take(words.ids[rare_idx]),
                ),
            }
        )


def _shared_symbols(words: pa.StringArray) -> np.ndarray:
    """Hash each word's first three bytes to a shared symbol, used when the word has no dedicated symbol."""
    buckets, offsets = trigram_buckets(words, SHARED_SYMBOL_BITS)
    return DEDICATED_SYMBOLS + buckets[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts. The end token is counted as the empty string."""
    for batch in batches:
        for texts in slice_by_bytes(batch["text"], 2 * SLICE_BYTES):
            words = split_words(pc.ascii_lower(texts))
            yield pa.record_batch(
                {
                    "word": pa.concat_arrays([words.spellings, pa.array([""])]),
                    "symbol": np.append(_shared_symbols(words.spellings), END).astype(
                        np.int16
                    ),
                    "count": np.append(
                        np.bincount(words.ids, minlength=len(words.spellings)),
                        words.texts,
                    ),
                }
            )


def _symbol_masses(counts_df: DataFrame, top_words: pa.Table) -> np.ndarray:
    """Sum the add-one counts by shared symbol, then move the counts of `top_words` to their dedicated symbols."""
    masses = np.r_[np.zeros(DEDICATED_SYMBOLS), np.ones(SYMBOLS - DEDICATED_SYMBOLS)]
    for symbol, mass in (
        counts_df.groupBy("symbol").agg(F.sum(F.col("count") + 1)).collect()
    ):
        masses[symbol] += mass
    dedicated_masses = top_words["count"].to_numpy() + 1
    np.subtract.at(masses, top_words["symbol"].to_numpy(), dedicated_masses)
    masses[END + 1 : END + 1 + len(dedicated_masses)] = dedicated_masses
    masses[END] = max(masses[END], 1)
    return masses


def _train_round(
    texts_df: DataFrame, num_shards: int, vocab: Vocabulary, parameters: Parameters
) -> Parameters:
    """Deduplicate and shard the texts, train each shard from `parameters`, and return the token-weighted average."""

    def encode_batch(batch: pa.Array) -> pa.Table:
        sequences = [
            vocab.encode(chunk)[0] for chunk in slice_by_bytes(batch, SLICE_BYTES)
        ]
        return pa.table({"symbols": pa.concat_arrays(sequences)})

    def train_shard(shard: pa.Table) -> pa.Table:
        stream = shard.sort_by("draw")["symbols"].combine_chunks().flatten().to_numpy()
        trained = train(parameters, stream, LEARNING_RATE)
        # The leading 1 becomes the total token count when summed across shards: the denominator of the average.
        weighted = len(stream) * np.concatenate(
            [[1.0], *(values.ravel() for values in trained.values())]
        )
        return pa.table({"place": np.arange(len(weighted)), "weighted": weighted})

    sharded_df = (
        with_scores(texts_df, "text", encode_batch, "symbols array<short>")
        .select("symbols")
        .distinct()
        .withColumn("draw", F.xxhash64("symbols"))
        .withColumn("shard", F.pmod("draw", F.lit(num_shards)).cast("int"))
    )
    weighted_df = group_by_partition_id(sharded_df, "shard", num_shards).applyInArrow(
        train_shard, "place long, weighted double"
    )
    sums_df = weighted_df.groupBy("place").agg(F.sum("weighted").alias("weighted"))
    sums = sums_df.toArrow().sort_by("place")["weighted"].to_numpy()
    if not len(sums):
        return parameters
    means = (sums[1:] / sums[0]).astype(np.float32)
    parts = np.split(means, np.cumsum([values.size for values in parameters.values()]))
    return {
        name: part.reshape(old.shape)
        for (name, old), part in zip(parameters.items(), parts)
    }
