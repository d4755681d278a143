"""Scoring toxicity with a bidirectional gated recurrent network and attention pooling.

The network reads overlapping windows of words. A text is at least as toxic as its worst window, so an insult counts
the same in a short text and in a long one. Hints that are too weak for that count by the mean of all its windows.

A word enters as three things: its own embedding, the embeddings of its characters in their context, and the evidence
that the labelled texts give against it and its stems. Stems carry what is known of an insult over to its other forms,
each of which may be too rare to tell by itself.

Labels belong to texts, not windows. So training takes turns: it finds each text's worst window, and learns
from that with the text's label.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.frames import with_scores
from playledger.llm.recurrent import (
    Adam,
    Gru,
    Parameters,
    normal,
    sigmoid,
    softmax,
    sum_by_row,
)
from playledger.llm.samples import LabelledCorpus, Sample, draw_sample
from playledger.llm.words import (
    TokenizedTexts,
    slice_by_bytes,
    split_alphabetic_words,
    lookup_hash_indices,
    trigram_buckets,
    word_hashes,
)

WINDOW, STRIDE = 24, 18
WORD_FEATURES = 7
CHARACTER_FEATURES = 8
UNITS = 12
EMBEDDED_WORDS, CHARACTER_BITS = 4096, 12
WINDOWS_PER_BLOCK = 512
# A word's stems are its first so many letters. The network sees the evidence of the word, and that of its worst stem.
STEM_LETTERS, EVIDENCE_FEATURES = (4, 5, 6, 7), 2
# How often an offensive word, or stem, is taken to make its text toxic. Harmless words share stems with insults.
WORD_EFFECT, STEM_EFFECT = 0.9, 0.6

TURNS = 3
STEPS_PER_TURN = 100
WINDOWS_PER_STEP = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.1
DROPOUT = 0.5
# The embeddings learn this much more slowly than the rest, which keeps them from memorising mislabelled texts.
EMBEDDING_SCALE = 0.05
NEWTON_STEPS, RIDGE = 25, 0.3

AHEAD, BEHIND = Gru("ahead"), Gru("behind")


class ToxicTerms(NamedTuple):
    """The words or stems that the labelled texts give evidence against."""

    spellings: pa.StringArray
    evidence: np.ndarray

    def against(self, spellings: pa.StringArray) -> np.ndarray:
        places = pc.index_in(spellings, value_set=self.spellings).fill_null(
            len(self.spellings)
        )
        return np.append(self.evidence, np.float32(0))[places.to_numpy()]


class ToxicityModel(NamedTuple):
    """The network's weights, with what it takes to turn words into its inputs and its outputs into a text's score."""

    parameters: Parameters
    # The sorted hashes of the words that have embeddings of their own.
    embedded: np.ndarray
    words: ToxicTerms
    stems: dict[int, ToxicTerms]
    # The slope and intercept that turn a text's `_Windows.tone` into a logit.
    tone_weights: np.ndarray

    def score(self, texts: pa.StringArray) -> np.ndarray:
        """For each text, the probability that its worst window gives or the one that its tone gives, if greater."""
        words = split_alphabetic_words(texts)
        hashes = word_hashes(words.spellings)
        features = _Spelled.of(
            words.spellings, lookup_hash_indices(self.embedded, hashes)
        ).features(self.parameters)
        by_stem = [
            suspects.against(_stems(words.spellings, letters))
            for letters, suspects in self.stems.items()
        ]
        evidence = np.column_stack(
            [self.words.against(words.spellings), np.max(by_stem, axis=0)]
        )
        windows = _Windows.of(words)
        logits = _window_logits(
            self.parameters, features, words.ids, evidence[words.ids], windows
        )
        worst = np.maximum.reduceat(logits, windows.firsts)
        return sigmoid(np.maximum(worst, windows.tone(logits) @ self.tone_weights))


def fit_toxicity_model(
    labelled: LabelledCorpus,
    max_texts: int = 4000,
    max_bytes: int = 12 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a `draw_sample` of at most `max_texts` whole texts and `max_bytes`, half for each label.

    The texts are weighted back to the labels' true shares, so scores estimate probabilities.
    """
    return train_on_sample(
        draw_sample(labelled, max_texts, max_bytes, seed, balanced=True), seed
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add each text's `score` from 0 to 1, and `predicted`: 1 if that reaches `threshold`, else 0.

    Every window of a text is scored, however long it is. A text that is null or has no words is one blank window.
    A model that saw no label gives 0.5 throughout. Repeated rows are all returned, and no rows give no rows. No other
    column is read; those with the added names are replaced.
    """

    def score(texts: pa.Array) -> pa.Table:
        return pa.table(
            {
                "score": np.concatenate(
                    [model.score(part) for part in slice_by_bytes(texts)]
                )
            }
        )

    scored = with_scores(docs.drop("predicted"), text, score, "score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


class _Windows(NamedTuple):
    """Overlapping runs of words that cover every text; `firsts` holds the number of each text's first one."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts) -> "_Windows":
        counts = 1 + np.maximum(-((WINDOW - np.diff(words.bounds)) // STRIDE), 0)
        firsts = np.cumsum(counts) - counts
        begins = np.repeat(words.bounds[:-1], counts)
        ends = np.repeat(words.bounds[1:], counts)
        strided = (
            begins + (np.arange(counts.sum()) - np.repeat(firsts, counts)) * STRIDE
        )
        # The last window is drawn back so as to end with the text.
        return cls(np.maximum(np.minimum(strided, ends - WINDOW), begins), ends, firsts)

    def places(self, chosen: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Which cells of (steps, chosen windows) hold a word, and those words' places in the texts."""
        places = self.starts[chosen] + np.arange(WINDOW)[:, None]
        filled = places < self.ends[chosen]
        return filled, places[filled]

    def worst(self, logits: np.ndarray) -> np.ndarray:
        """The number of each text's window with the greatest logit."""
        owners = np.searchsorted(self.firsts, np.arange(len(logits)), side="right")
        return np.lexsort([-logits, owners])[self.firsts]

    def tone(self, logits: np.ndarray) -> np.ndarray:
        """One row per text: the logarithm of its windows' mean probability, which its length does not raise, and 1."""
        sums = np.add.reduceat(sigmoid(logits.astype(np.float64)), self.firsts)
        means = sums / np.diff(self.firsts, append=len(logits))
        return np.column_stack([np.log(means + 1e-4), np.ones(len(means))])


class _Spelled(NamedTuple):
    """Words as the rows that they read in the two embedding tables."""

    word_rows: np.ndarray
    character_rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, spellings: pa.StringArray, word_rows: np.ndarray) -> "_Spelled":
        return cls(word_rows, *trigram_buckets(spellings, CHARACTER_BITS))

    def features(self, parameters: Parameters) -> np.ndarray:
        columns = (column[self.character_rows] for column in parameters["characters"].T)
        summed = np.stack(
            [np.add.reduceat(column, self.offsets[:-1]) for column in columns], axis=1
        )
        return EMBEDDING_SCALE * np.hstack(
            [parameters["words"][self.word_rows], summed * self._damping(summed.dtype)]
        )

    def gradients(self, parameters: Parameters, by_features: np.ndarray) -> Parameters:
        by_words, by_summed = np.hsplit(EMBEDDING_SCALE * by_features, [WORD_FEATURES])
        by_characters = np.repeat(
            by_summed * self._damping(by_summed.dtype), np.diff(self.offsets), axis=0
        )
        return {
            "words": sum_by_row(self.word_rows, by_words, len(parameters["words"])),
            "characters": sum_by_row(
                self.character_rows, by_characters, len(parameters["characters"])
            ),
        }

    def _damping(self, kind: np.dtype) -> np.ndarray:
        return np.diff(self.offsets).astype(kind)[:, None] ** -0.5


class ForwardPass:
    """The network's pass over windows of (steps, lanes, features), which yields one of `logits` per lane."""

    def __init__(self, parameters: Parameters, inputs: np.ndarray, filled: np.ndarray):
        self._parameters = parameters
        self._ahead = AHEAD.forward(parameters, inputs)
        self._behind = BEHIND.forward(parameters, inputs[::-1])
        self._states = np.concatenate(
            [self._ahead.states.mT, self._behind.states.mT[::-1]], axis=1
        )
        self._attention = softmax(
            np.where(filled, parameters["attention"] @ self._states, -30)
        )
        # Pooling the states and then weighing them equals weighing each and pooling that, which is cheaper.
        self._opinions = parameters["output"] @ self._states
        self._pooled = (self._attention * self._opinions).sum(axis=0)
        self._filled = filled
        self.logits = self._pooled + parameters["output_bias"]

    def gradients(self, by_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """From the loss's gradient by the logits, those by the weights and by the inputs."""
        parameters = self._parameters
        by_opinions = by_logits * self._attention
        by_attention = by_opinions * (self._opinions - self._pooled) * self._filled
        by_states = (
            by_opinions[..., None] * parameters["output"]
            + by_attention[..., None] * parameters["attention"]
        )
        by_ahead, by_behind = np.split(by_states, 2, axis=2)
        ahead, by_inputs = AHEAD.backward(parameters, self._ahead, by_ahead)
        behind, by_reversed_inputs = BEHIND.backward(
            parameters, self._behind, by_behind[::-1]
        )
        head = {
            "output": np.einsum("sl,sul->u", by_opinions, self._states),
            "attention": np.einsum("sl,sul->u", by_attention, self._states),
            "output_bias": by_logits.sum(keepdims=True),
        }
        return ahead | behind | head, by_inputs + by_reversed_inputs[::-1]


def initial_parameters(random: np.random.Generator, embedded_words: int) -> Parameters:
    """Random weights, with one more word embedding that all other words share."""
    features = WORD_FEATURES + CHARACTER_FEATURES + EVIDENCE_FEATURES
    return {
        "words": normal(random, 0.1, embedded_words + 1, WORD_FEATURES),
        "characters": normal(random, 0.1, 2**CHARACTER_BITS, CHARACTER_FEATURES),
        **AHEAD.initial(random, features, UNITS),
        **BEHIND.initial(random, features, UNITS),
        "attention": np.zeros(2 * UNITS, np.float32),
        "output": np.zeros(2 * UNITS, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def train_on_sample(sample: Sample, seed: int = 0) -> ToxicityModel:
    """Train the network on the sample's worst windows, found first by evidence and then by the network itself."""
    random = np.random.default_rng(seed % 2**64)
    words = split_alphabetic_words(sample.texts)
    hashes = word_hashes(words.spellings)
    windows = _Windows.of(words)
    spread, suspect_words, against_words = _score_word_evidence(
        words, sample.labels, WORD_EFFECT
    )
    suspect_stems, against_stems = _score_stems(words, sample.labels)
    others_evidence = np.column_stack([against_words, against_stems])
    embedded = np.sort(hashes[np.argsort(-spread, kind="stable")[:EMBEDDED_WORDS]])
    word_rows = lookup_hash_indices(embedded, hashes)
    adam = Adam(initial_parameters(random, len(embedded)), WEIGHT_DECAY)

    def learn(
        chosen: np.ndarray, texts: np.ndarray, weights: np.ndarray, rate: float
    ) -> None:
        filled, places = windows.places(chosen)
        spelled = _Spelled.of(
            words.spellings.take(words.ids[places]), word_rows[words.ids[places]]
        )
        kept = (random.random((len(places), 1)) >= DROPOUT) / np.float32(1 - DROPOUT)
        inputs = _build_inputs(
            spelled.features(adam.parameters) * kept, others_evidence[places], filled
        )
        reading = ForwardPass(adam.parameters, inputs, filled)
        errors = sigmoid(reading.logits) - sample.labels[texts]
        gradients, by_inputs = reading.gradients(errors * weights / weights.sum())
        by_features = by_inputs[filled][:, :-EVIDENCE_FEATURES] * kept
        adam.step(gradients | spelled.gradients(adam.parameters, by_features), rate)

    def read_all() -> np.ndarray:
        features = _Spelled.of(words.spellings, word_rows).features(adam.parameters)
        return _window_logits(
            adam.parameters, features, words.ids, others_evidence, windows
        )

    for turn in range(TURNS if words.texts else 0):
        if turn == 0:
            running = np.r_[
                0, np.cumsum((others_evidence**4).sum(axis=1), dtype=np.float64)
            ]
            logits = (
                running[np.minimum(windows.starts + WINDOW, windows.ends)]
                - running[windows.starts]
            )
        else:
            logits = read_all()
        worst = windows.worst(logits)
        # Both labels are drawn equally often, and weighted back to their true shares.
        chances = 1 / np.bincount(sample.labels.astype(int))[sample.labels.astype(int)]
        for step in range(turn * STEPS_PER_TURN, (turn + 1) * STEPS_PER_TURN):
            texts = random.choice(
                words.texts, WINDOWS_PER_STEP, p=chances / chances.sum()
            )
            weights = (sample.weights[texts] / chances[texts]).astype(np.float32)
            learn(
                worst[texts],
                texts,
                weights,
                LEARNING_RATE * min(1, 2 - 2 * step / (TURNS * STEPS_PER_TURN)),
            )

    tone_weights = _fit_logistic(
        windows.tone(read_all()), sample.labels, sample.weights
    )
    return ToxicityModel(
        adam.parameters, embedded, suspect_words, suspect_stems, tone_weights
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """The coefficients of a weighted logistic regression with a ridge penalty, by Newton's method.

    Only the weights' ratios count, so the penalty holds however many texts a sample stands for.
    """
    fitted = np.zeros(features.shape[1])
    weights = weights * len(weights) / weights.sum()
    for _ in range(NEWTON_STEPS):
        chances = sigmoid(features @ fitted)
        gradient = features.T @ (weights * (chances - labels)) + RIDGE * fitted
        curvature = (
            features.T * (weights * chances * (1 - chances))
        ) @ features + RIDGE * np.eye(len(fitted))
        fitted -= np.linalg.solve(curvature, gradient)
    return fitted


def _stems(spellings: pa.StringArray, letters: int) -> pa.StringArray:
    return pc.utf8_slice_codeunits(spellings, 0, letters)


def _score_stems(
    words: TokenizedTexts, labels: np.ndarray
) -> tuple[dict[int, ToxicTerms], np.ndarray]:
    """The suspect stems of each length; and per word, the other texts' evidence against its worst stem."""
    suspects = {}
    worst = np.zeros(len(words.ids), np.float32)
    for letters in STEM_LETTERS:
        stems = _stems(words.spellings, letters).dictionary_encode()
        stemmed = TokenizedTexts(
            stems.dictionary, stems.indices.to_numpy()[words.ids], words.bounds
        )
        _, suspects[letters], others = _score_word_evidence(
            stemmed, labels, STEM_EFFECT
        )
        np.maximum(worst, others, out=worst)
    return suspects, worst


def _score_word_evidence(
    words: TokenizedTexts, labels: np.ndarray, effect: float
) -> tuple[np.ndarray, ToxicTerms, np.ndarray]:
    """How many texts hold each distinct word, the suspects among those; and per word, the other texts' evidence.

    Training sees only the last, so that a text does not testify about itself and the network learns how far the
    evidence can be trusted on new texts.
    """
    holders = np.zeros((2, len(words.spellings)), np.float32)
    for label, start, end in zip(labels.astype(int), words.bounds, words.bounds[1:]):
        holders[label, words.ids[start:end]] += 1
    clean, toxic = holders
    share = (labels.sum() + 1) / (len(labels) + 2)

    def evidence(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """How much likelier the labels are if the word has the `effect` than if it means nothing."""
        telling = share + effect * (1 - share)
        log_odds = toxic * np.log(telling / share) + clean * np.log(
            (1 - telling) / (1 - share)
        )
        return 3 * np.tanh(np.maximum(log_odds, 0) / 8)

    in_toxic_text = np.repeat(labels > 0, np.diff(words.bounds))
    others = np.where(
        in_toxic_text,
        evidence(toxic - 1, clean)[words.ids],
        evidence(toxic, clean - 1)[words.ids],
    )
    overall = evidence(toxic, clean)
    return (
        clean + toxic,
        ToxicTerms(words.spellings.filter(overall > 0), overall[overall > 0]),
        others,
    )


def _build_inputs(
    features: np.ndarray, evidence: np.ndarray, filled: np.ndarray
) -> np.ndarray:
    inputs = np.zeros(
        (*filled.shape, features.shape[1] + EVIDENCE_FEATURES), features.dtype
    )
    inputs[filled] = np.column_stack([features, evidence])
    return inputs


def _window_logits(
    parameters: Parameters,
    features: np.ndarray,
    ids: np.ndarray,
    evidence: np.ndarray,
    windows: _Windows,
) -> np.ndarray:
    logits = np.empty(len(windows.starts), np.float32)
    for at in range(0, len(logits), WINDOWS_PER_BLOCK):
        block = slice(at, at + WINDOWS_PER_BLOCK)
        filled, places = windows.places(block)
        inputs = _build_inputs(
            features.take(ids[places], axis=0), evidence[places], filled
        )
        logits[block] = ForwardPass(parameters, inputs, filled).logits
    return logits
