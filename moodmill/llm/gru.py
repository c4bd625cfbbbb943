"""A bidirectional GRU with attention pooling that outputs one logit per window of words.

Arrays are indexed by gate (update, reset, candidate), then direction (forward, backward), then window and hidden unit.
Windows are passed as a (position, window) matrix of embedding indices; short windows are padded with `PADDING`.
"""

from dataclasses import dataclass, fields

import numpy as np

PADDING = -1

# Saturates the update gate, so the hidden state passes through padding unchanged in both directions.
_OPEN_GATE_BIAS = 40.0


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass
class AttentiveGru:
    """Bidirectional GRU whose `heads` project each hidden state to an attention score and a scalar value."""

    input_weights: np.ndarray
    input_bias: np.ndarray
    state_weights: np.ndarray
    heads: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, units: int, rng: np.random.Generator
    ) -> "AttentiveGru":
        def sample(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

        input_bias = np.zeros((3, 2, 1, units), np.float32)
        bias = np.zeros(1, np.float32)
        return cls(
            sample(3, 2, input_size, units),
            input_bias,
            sample(3, 2, units, units),
            sample(2, units, 2),
            bias,
        )

    def parameters(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def project(self, embeddings: np.ndarray) -> np.ndarray:
        """Precompute each embedding's gate inputs for reuse across occurrences. The last entry is for padding."""
        projected = (
            np.vstack(
                [embeddings, np.zeros((1, embeddings.shape[1]), embeddings.dtype)]
            )
            @ self.input_weights
        )
        projected += self.input_bias
        projected[0, :, PADDING] = _OPEN_GATE_BIAS
        return projected

    def logits(self, projected: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the logit of each window."""
        attention, values = self._attend(self._run(projected, windows), windows)
        return (attention * values).sum(axis=0) + self.bias

    def gradients(
        self, embeddings: np.ndarray, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Backpropagate the mean cross-entropy through time. Return gradients for `parameters` and `embeddings`."""
        projected, cache = self.project(embeddings), []
        states = self._run(projected, windows, cache)
        attention, values = self._attend(states, windows)
        pooled = (attention * values).sum(axis=0)
        grad_logits = (sigmoid(pooled + self.bias) - labels) / len(labels)

        grad_by_position = np.stack(
            [grad_logits * attention * (values - pooled), grad_logits * attention],
            axis=-1,
        )
        grad_by_step = _to_bidirectional(grad_by_position)
        grad_from_heads = grad_by_step @ self.heads.mT
        grad_gates = np.empty((len(windows), 3, *states.shape[1:]), states.dtype)
        grad_state_weights = np.zeros_like(self.state_weights)
        grad_from_next_step = 0
        for step in reversed(range(len(windows))):
            prev_state, update, reset, recurrent, candidate = cache[step]
            grad_state = grad_from_next_step + grad_from_heads[step]
            grad_gates[step, 0] = (
                grad_state * (prev_state - candidate) * update * (1 - update)
            )
            grad_gates[step, 2] = grad_candidate = (
                grad_state * (1 - update) * (1 - candidate**2)
            )
            grad_gates[step, 1] = grad_candidate * recurrent * reset * (1 - reset)
            grad_recurrent = np.stack([*grad_gates[step, :2], grad_candidate * reset])
            grad_state_weights += prev_state.mT @ grad_recurrent
            grad_from_next_step = grad_state * update + (
                grad_recurrent @ self.state_weights.mT
            ).sum(axis=0)

        indices = _to_bidirectional(windows)
        grad_embeddings = np.zeros_like(embeddings)
        np.add.at(
            grad_embeddings, indices, (grad_gates @ self.input_weights.mT).sum(axis=1)
        )
        grad_parameters = [
            (embeddings[indices].mT[:, None] @ grad_gates).sum(axis=0),
            grad_gates.sum(axis=0).sum(axis=2, keepdims=True),
            grad_state_weights,
            (states.mT @ grad_by_step).sum(axis=0),
            grad_logits.sum(keepdims=True),
        ]
        return grad_parameters, grad_embeddings

    def _run(
        self, projected: np.ndarray, windows: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return the hidden states of both directions after each step, saving activations to `cache` if given."""
        _, _, vocab_size, units = projected.shape
        table = projected.reshape(3, -1, units)
        indices = _to_bidirectional(windows % vocab_size) + [[0], [vocab_size]]
        states = np.zeros(
            (len(windows) + 1, 2, windows.shape[1], units), projected.dtype
        )
        for step, prev_state in enumerate(states[:-1]):
            gate_inputs = table.take(indices[step], axis=1)
            recurrent = prev_state @ self.state_weights
            update, reset = sigmoid(gate_inputs[:2] + recurrent[:2])
            candidate = np.tanh(gate_inputs[2] + reset * recurrent[2])
            states[step + 1] = candidate + update * (prev_state - candidate)
            if cache is not None:
                cache.append((prev_state, update, reset, recurrent[2], candidate))
        return states[1:]

    def _attend(
        self, states: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's attention weight within its window, and its value."""
        by_step = states @ self.heads
        by_position = by_step[:, 0] + by_step[::-1, 1]
        scores = np.where(windows == PADDING, -np.inf, by_position[..., 0])
        weights = np.exp(scores - scores.max(axis=0))
        return weights / weights.sum(axis=0), by_position[..., 1]


class Adam:
    """Adam optimiser (Kingma and Ba) with the default decay rates. Updates `parameters` in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._parameters, self._steps = parameters, 0
        self._moments = [
            (np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for parameter, (m, v), gradient in zip(
            self._parameters, self._moments, gradients
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= (
                learning_rate
                * m
                / (1 - 0.9**self._steps)
                / (np.sqrt(v / (1 - 0.999**self._steps)) + 1e-8)
            )


def _to_bidirectional(by_position: np.ndarray) -> np.ndarray:
    """Stack a sequence with its reverse, giving the forward and backward inputs for each time step."""
    return np.stack([by_position, by_position[::-1]], axis=1)
