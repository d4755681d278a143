"""The language model's network: a GRU layer that predicts each symbol from the preceding ones.

The output is a class-factored softmax (Goodman, 2001): one softmax predicts the symbol's class and another its slot
within that class, so a prediction costs CLASSES + SLOTS dot products instead of CLASSES * SLOTS. Texts are
concatenated, each terminated by END.
"""

import math
from itertools import pairwise

import numpy as np

from playledger.llm.recurrent import Adam, Gru, Parameters, normal, softmax, sum_by_row

CLASSES = SLOTS = 32
SYMBOLS = CLASSES * SLOTS
END = 0
FEATURES, UNITS = 8, 16

TRUNCATION = 16
MIN_LANES, MAX_LANES = 16, 512
# Short streams are repeated for up to MAX_PASSES epochs to reach MIN_UPDATES optimiser steps.
MIN_UPDATES, MAX_PASSES = 256, 8
SYMBOLS_PER_WINDOW = 4096

GRU = Gru("gru")


class Prediction:
    """The factored softmax probabilities of `targets` given hidden `states`, one per row."""

    def __init__(self, parameters: Parameters, states: np.ndarray, targets: np.ndarray):
        self._parameters = parameters
        # Sort by class so that rows using the same slot weights are contiguous.
        self._order = np.argsort((targets // SLOTS).astype(np.uint8), kind="stable")
        classes, slots = np.divmod(targets[self._order].astype(np.intp), SLOTS)
        offsets = np.searchsorted(classes, np.arange(CLASSES + 1)).tolist()
        self._runs = [
            (class_id, slice(*run))
            for class_id, run in enumerate(pairwise(offsets))
            if run[0] < run[1]
        ]
        states_with_bias = np.ones((len(states), UNITS + 1), states.dtype)
        states_with_bias[:, :UNITS] = states
        self._states = states_with_bias.take(self._order, axis=0)
        self._classes = softmax(parameters["classes"] @ self._states.T)
        slot_logits = [
            parameters["slots"][class_id] @ self._states[run].T
            for class_id, run in self._runs
        ]
        self._slots = softmax(np.hstack(slot_logits))
        rows = np.arange(len(states))
        self._right_class = classes * len(states) + rows
        self._right_slot = slots * len(states) + rows

    def log_probabilities(self) -> np.ndarray:
        probabilities = self._classes.take(self._right_class) * self._slots.take(
            self._right_slot
        )
        return self._unsorted(np.log(np.maximum(probabilities, 1e-37)))

    def gradients(self) -> tuple[Parameters, np.ndarray]:
        """Return the gradients of the summed cross-entropy with respect to the weights and the states.

        This overwrites the probabilities in place, so the prediction cannot be reused afterwards.
        """
        grad_classes = self._classes
        grad_slots = self._slots
        grad_classes.reshape(-1)[self._right_class] -= 1
        grad_slots.reshape(-1)[self._right_slot] -= 1
        grad_states = grad_classes.T @ self._parameters["classes"][:, :UNITS]
        grad_slot_weights = np.zeros_like(self._parameters["slots"])
        for class_id, run in self._runs:
            grad_slot_weights[class_id] = grad_slots[:, run] @ self._states[run]
            grad_states[run] += (
                grad_slots[:, run].T @ self._parameters["slots"][class_id, :, :UNITS]
            )
        return {
            "classes": grad_classes @ self._states,
            "slots": grad_slot_weights,
        }, self._unsorted(grad_states)

    def _unsorted(self, values: np.ndarray) -> np.ndarray:
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        return values.take(inverse_order, axis=0)


def initial_parameters(masses: np.ndarray, rng: np.random.Generator) -> Parameters:
    """Return initial weights that ignore context and predict each symbol in proportion to its mass."""
    masses_by_class = np.maximum(masses, 1e-6).reshape(CLASSES, SLOTS)
    classes = np.zeros((CLASSES, UNITS + 1), np.float32)
    slots = np.zeros((CLASSES, SLOTS, UNITS + 1), np.float32)
    classes[:, UNITS] = np.log(masses_by_class.sum(axis=1) / masses_by_class.sum())
    slots[:, :, UNITS] = np.log(
        masses_by_class / masses_by_class.sum(axis=1, keepdims=True)
    )
    gru_parameters = GRU.initial(rng, FEATURES, UNITS, memory=3.0)
    return {
        "symbols": normal(rng, 0.3, SYMBOLS, FEATURES),
        **gru_parameters,
        "classes": classes,
        "slots": slots,
    }


def window_gradients(
    parameters: Parameters,
    inputs: np.ndarray,
    targets: np.ndarray,
    state: np.ndarray | None,
) -> tuple[Parameters, np.ndarray]:
    """Run truncated backpropagation over one (steps, batch size) window; return the gradients and final state."""
    keep_mask = (inputs != END).astype(parameters["symbols"].dtype)
    trace = GRU.forward(
        parameters, parameters["symbols"].take(inputs, axis=0), state, keep_mask
    )
    grad_head, grad_states = Prediction(
        parameters, trace.states.reshape(-1, UNITS), targets.ravel()
    ).gradients()
    grad_gru, grad_inputs = GRU.backward(
        parameters, trace, grad_states.reshape(*targets.shape, UNITS)
    )
    grad_embeddings = sum_by_row(
        inputs.ravel().astype(np.intp), grad_inputs.reshape(-1, FEATURES), SYMBOLS
    )
    return grad_head | grad_gru | {"symbols": grad_embeddings}, trace.states[-1]


def train(
    parameters: Parameters, stream: np.ndarray, learning_rate: float
) -> Parameters:
    """Train on the whole symbol stream, split into a batch of parallel sequences, and return the updated weights."""
    batch_size = int(
        np.clip(len(stream) // (TRUNCATION * MIN_UPDATES), MIN_LANES, MAX_LANES)
    )
    num_windows = math.ceil(len(stream) / (batch_size * TRUNCATION))
    num_updates = max(num_windows, min(MIN_UPDATES, MAX_PASSES * num_windows))
    first_window = (
        np.arange(batch_size) * num_windows * TRUNCATION
        + np.arange(-1, TRUNCATION)[:, None]
    )
    adam, state = Adam(parameters), None
    for update in range(num_updates):
        symbols = stream[(first_window + update * TRUNCATION) % len(stream)]
        gradients, state = window_gradients(
            adam.parameters, symbols[:-1], symbols[1:], state
        )
        adam.step(gradients, learning_rate * min(1, 2 - 2 * update / num_updates))
    return adam.parameters


def log_likelihoods(
    parameters: Parameters, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log-probability of each text, where text i is `symbols[offsets[i]:offsets[i + 1]]`.

    Texts are processed as one batch, with hidden states carried across windows. They are sorted longest first, so
    the batch can shrink from the end as texts finish.
    """
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[order]
    lengths = np.diff(offsets)[order]
    totals = np.zeros(len(order))
    state = np.zeros((len(order), UNITS), parameters["symbols"].dtype)
    position = 0
    while batch_size := np.count_nonzero(lengths > position):
        steps = np.arange(
            position - 1,
            min(position + max(SYMBOLS_PER_WINDOW // batch_size, 1), lengths[0]),
        )[:, None]
        window = symbols[(starts[:batch_size] + steps) % len(symbols)]
        states = GRU.forward(
            parameters,
            parameters["symbols"].take(window[:-1], axis=0),
            state[:batch_size],
        ).states
        log_probs = Prediction(
            parameters, states.reshape(-1, UNITS), window[1:].ravel()
        ).log_probabilities()
        totals[:batch_size] += (
            log_probs.reshape(-1, batch_size) * (steps[1:] < lengths[:batch_size])
        ).sum(axis=0, dtype=np.float64)
        state = states[-1]
        position = position + len(states)
    return totals[np.argsort(order)]
