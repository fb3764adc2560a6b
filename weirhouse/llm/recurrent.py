"""A bidirectional GRU that predicts class probabilities for every byte.

The input is a byte array of shape ``(time, batch)``. Computation is vectorised across the batch and both directions,
so each time step takes only a few array operations regardless of batch size.
"""

from typing import NamedTuple

import numpy as np

# Pads each sequence after the end of its text. This byte never occurs in UTF-8.
PADDING = 0xFF
_VOCAB_SIZE = 256


class Network(NamedTuple):
    """GRU weights. The three gates are update, reset and candidate; the two directions are forward and backward."""

    inputs: np.ndarray
    """Byte embeddings for each gate: ``(gate, direction * byte, hidden)``."""
    recurrent: np.ndarray
    """``(gate, direction, hidden, hidden)``"""
    output: np.ndarray
    """``(direction, class, hidden)``"""
    bias: np.ndarray
    """``(class, 1, 1)``"""

    @classmethod
    def random(
        cls, n_hidden: int, n_classes: int, rng: np.random.Generator
    ) -> "Network":
        """Return a randomly initialised network."""
        shapes = (
            (3, 2 * _VOCAB_SIZE, n_hidden),
            (3, 2, n_hidden, n_hidden),
            (2, n_classes, n_hidden),
            (n_classes, 1, 1),
        )
        return cls(*(rng.normal(0, 0.3, shape).astype(np.float32) for shape in shapes))

    def probabilities(self, byte_ids: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape ``(class, time, batch)``, with zeros at padded positions."""
        return self._classify(self._run(_bidirectional_indices(byte_ids)), byte_ids)

    def gradients(self, byte_ids: np.ndarray, labels: np.ndarray) -> "Network":
        """Return gradients of the mean per-byte cross-entropy against sequence labels, backpropagated through time."""
        indices = _bidirectional_indices(byte_ids)
        activations = []
        states = self._run(indices, activations)
        is_text = byte_ids != PADDING
        d_logits = self._classify(states, byte_ids)
        d_logits[labels, :, np.arange(len(labels))] -= is_text.T
        d_logits /= is_text.sum()
        d_scores = np.stack([d_logits, d_logits[:, ::-1]]).reshape(2, len(d_logits), -1)
        d_output = d_scores @ states.reshape(2, -1, states.shape[-1])
        d_states = (d_scores.swapaxes(1, 2) @ self.output).reshape(states.shape)

        d_gates = np.empty((3, *indices.shape, states.shape[-1]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[:, 0])
        for step in reversed(range(len(indices))):
            prev_state, update, reset, candidate_hidden_proj, candidate = activations[
                step
            ]
            d_state += d_states[:, step]
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_reset = d_candidate * candidate_hidden_proj * reset * (1 - reset)
            d_gates[:, step] = d_update, d_reset, d_candidate
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
            d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * update + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        flat_indices = (
            indices[..., None] * states.shape[-1] + np.arange(states.shape[-1])
        ).ravel()
        d_inputs = np.stack(
            [
                np.bincount(flat_indices, d_gate.ravel(), self.inputs[0].size)
                for d_gate in d_gates
            ]
        )
        return Network(
            d_inputs.reshape(self.inputs.shape),
            d_recurrent,
            d_output,
            d_logits.sum((1, 2), keepdims=True),
        )

    def _run(self, indices: np.ndarray, activations: list | None = None) -> np.ndarray:
        """Return hidden states of shape ``(direction, time, batch, hidden)``, in each direction's processing order."""
        n_steps, _, batch_size = indices.shape
        states = np.empty(
            (2, n_steps, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        state = np.zeros_like(states[:, 0])
        for step in range(n_steps):
            input_proj = self.inputs.take(indices[step], axis=1, mode="clip")
            hidden_proj = state @ self.recurrent
            update, reset = _sigmoid_in_place(
                np.add(input_proj[:2], hidden_proj[:2], out=input_proj[:2])
            )
            candidate = np.tanh(
                np.add(input_proj[2], reset * hidden_proj[2], out=input_proj[2]),
                out=input_proj[2],
            )
            if activations is not None:
                activations.append((state, update, reset, hidden_proj[2], candidate))
            delta = state - candidate
            delta *= update
            state = np.add(delta, candidate, out=states[:, step])
        return states

    def _classify(self, states: np.ndarray, byte_ids: np.ndarray) -> np.ndarray:
        scores = self.output @ states.reshape(2, -1, states.shape[-1]).swapaxes(1, 2)
        forward, backward = scores.reshape(2, -1, *byte_ids.shape)
        logits = forward + backward[:, ::-1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits * ((byte_ids != PADDING) / exp_logits.sum(axis=0))


def _bidirectional_indices(byte_ids: np.ndarray) -> np.ndarray:
    """Return embedding indices into ``inputs``, with shape ``(time, direction, batch)``."""
    forward = byte_ids.astype(np.intp, order="C")
    return np.stack([forward, forward[::-1] + _VOCAB_SIZE], axis=1)


def _sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values
