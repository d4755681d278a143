"""NumPy implementations of a GRU layer (Cho et al., 2014), its backward pass, and the Adam optimiser.

Sequences have shape (steps, batch, features). Internally the layer uses (steps, features, batch),
so that each gate is one contiguous block.
"""

from typing import NamedTuple

import numpy as np

Parameters = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """The hidden state after each step, plus the intermediate values needed for the backward pass."""

    states: np.ndarray
    inputs: np.ndarray
    keep: np.ndarray | None
    steps: list[tuple[np.ndarray, ...]]


def normal(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    return (scale * rng.standard_normal(shape)).astype(np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the softmax along the first axis."""
    shifted = logits - logits.max(axis=0)
    np.exp(shifted, out=shifted)
    shifted /= shifted.sum(axis=0)
    return shifted


def sum_by_row(indices: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    """Sum `values` by row index to get the gradient of an embedding table with `num_rows` rows."""
    return np.stack(
        [np.bincount(indices, column, num_rows) for column in values.T], axis=1
    ).astype(values.dtype)


class Gru(NamedTuple):
    """A single GRU layer whose weights are stored in the network's parameters under the prefix `name`."""

    name: str

    def initial(
        self, rng: np.random.Generator, input_size: int, units: int, memory: float = 0.0
    ) -> Parameters:
        """Initialise random weights. Update gate biases range from 0 to `memory`, so some units retain state longer."""
        bias = np.zeros((3 * units, 1), np.float32)
        bias[units : 2 * units, 0] = np.linspace(0, memory, units)
        w_input = normal(rng, input_size**-0.5, 3 * units, input_size)
        return self._named(
            w_input, normal(rng, 0.5 * units**-0.5, 3 * units, units), bias
        )

    def forward(
        self,
        parameters: Parameters,
        inputs: np.ndarray,
        state: np.ndarray | None = None,
        keep_mask: np.ndarray | None = None,
    ) -> ForwardCache:
        """Run the forward pass from `state`, or from zeros.

        Where `keep_mask` is 0, that sequence's hidden state is reset before the step.
        """
        w_input, w_state, bias = self._weights(parameters)
        units = w_state.shape[1]
        input_proj = w_input @ inputs.transpose(0, 2, 1)
        input_proj += bias
        states = np.empty((len(inputs), units, inputs.shape[1]), inputs.dtype)
        steps = []
        state = (
            np.zeros_like(states[0]) if state is None else np.ascontiguousarray(state.T)
        )
        for step, step_proj in enumerate(input_proj):
            if keep_mask is not None:
                state = state * keep_mask[step]
            state_proj = w_state @ state
            gates = sigmoid(step_proj[: 2 * units] + state_proj[: 2 * units])
            candidate = np.tanh(
                step_proj[2 * units :] + gates[:units] * state_proj[2 * units :]
            )
            steps.append((state, gates, state_proj[2 * units :], candidate))
            state = np.add(
                candidate, gates[units:] * (state - candidate), out=states[step]
            )
        return ForwardCache(states.transpose(0, 2, 1), inputs, keep_mask, steps)

    def backward(
        self, parameters: Parameters, cache: ForwardCache, d_states: np.ndarray
    ) -> tuple[Parameters, np.ndarray]:
        """Backpropagate the hidden state gradients and return the weight and input gradients."""
        w_input, w_state, _ = self._weights(parameters)
        units = w_state.shape[1]
        d_states = np.ascontiguousarray(d_states.transpose(0, 2, 1))
        d_input_proj = np.empty(
            (len(d_states), 3 * units, d_states.shape[2]), d_states.dtype
        )
        d_w_state, d_carry = np.zeros_like(w_state), 0
        for step in reversed(range(len(d_states))):
            prev_state, gates, state_proj, candidate = cache.steps[step]
            d_state = d_states[step] + d_carry
            d_step_proj = d_input_proj[step]
            d_carry = d_state * gates[units:]
            d_candidate = np.multiply(
                d_state - d_carry,
                1 - candidate * candidate,
                out=d_step_proj[2 * units :],
            )
            np.multiply(d_candidate, state_proj, out=d_step_proj[:units])
            np.multiply(
                d_state, prev_state - candidate, out=d_step_proj[units : 2 * units]
            )
            d_step_proj[: 2 * units] *= gates * (1 - gates)
            d_state_proj = d_step_proj.copy()
            d_state_proj[2 * units :] *= gates[:units]
            d_w_state += d_state_proj @ prev_state.T
            d_carry += w_state.T @ d_state_proj
            if cache.keep is not None:
                d_carry *= cache.keep[step]
        d_bias = d_input_proj.sum(axis=0).sum(axis=1, keepdims=True)
        d_weights = self._named(
            (d_input_proj @ cache.inputs).sum(axis=0), d_w_state, d_bias
        )
        return d_weights, d_input_proj.transpose(0, 2, 1) @ w_input

    def _named(
        self, w_input: np.ndarray, w_state: np.ndarray, bias: np.ndarray
    ) -> Parameters:
        return {
            f"{self.name}_input": w_input,
            f"{self.name}_state": w_state,
            f"{self.name}_bias": bias,
        }

    def _weights(self, parameters: Parameters) -> list[np.ndarray]:
        return [
            parameters[f"{self.name}_{suffix}"] for suffix in ("input", "state", "bias")
        ]


class Adam:
    """Adam (Kingma and Ba, 2015) with decoupled weight decay. Updates its own copy of `parameters`."""

    def __init__(self, parameters: Parameters, weight_decay: float = 0.0):
        self.parameters = {name: values.copy() for name, values in parameters.items()}
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in parameters.items()
        }
        self._decay, self._steps = weight_decay, 0

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self.parameters[name] *= 1 - learning_rate * self._decay
            self.parameters[name] -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
