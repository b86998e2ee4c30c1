"""A bidirectional LSTM for binary sequence labelling.

Sequences are passed concatenated, along with their lengths. They are packed by time step, longest
first, so no padding or truncation is needed. The first axis of the recurrent arrays is the
direction.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets, ranges

# Features, sequence lengths, and labels (NaN where unknown).
Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _build_timestep_schedule(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return time-major item indices for both directions, and the slice for each time step."""
    batch_sizes = np.bincount(ranges(0, lengths))
    sequence_ids = np.argsort(-lengths, kind="stable")[ranges(0, batch_sizes)]
    timesteps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    offsets = sizes_to_offsets(lengths)
    order = np.stack(
        [offsets[sequence_ids] + timesteps, offsets[sequence_ids + 1] - 1 - timesteps]
    )
    return order, [
        slice(*bounds) for bounds in pairwise(sizes_to_offsets(batch_sizes).tolist())
    ]


class BiLstm:
    """A dense layer, forward and backward LSTMs, and a logistic output layer over all three."""

    def __init__(self, input_dim: int, width: int, rng: np.random.Generator) -> None:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape)

        weights = {
            "dense": init_weights(input_dim, width),
            "input": init_weights(2, width, 4 * width),
            "recurrent": init_weights(2, width, 4 * width),
            # Gate order is input, forget, output, candidate. The forget gate bias starts at 1.
            "bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], width), (2, 1, 1)),
            "output": init_weights(3 * width, 1).reshape(3, width),
        }
        self.width = width
        self.weights = {
            name: value.astype(np.float32) for name, value in weights.items()
        }

    def chances(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each item."""
        return self._forward(features, *_build_timestep_schedule(lengths))[0]

    def fit(
        self, batches: Iterable[Batch], num_steps: int, learning_rate: float = 0.02
    ) -> None:
        """Minimise cross entropy for ``num_steps`` Adam steps, with linear learning rate decay."""
        first_moments = {name: 0.0 for name in self.weights}
        second_moments = dict(first_moments)
        for step, batch in zip(range(1, num_steps + 1), batches):
            step_size = (
                learning_rate
                * (1 - step / (num_steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(*batch).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-7)
                )

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross entropy by backpropagation through time."""
        weights, (order, step_slices) = self.weights, _build_timestep_schedule(lengths)
        probs, dense, gates, (prev_hidden, prev_cells, hidden, cells) = self._forward(
            features, order, step_slices
        )
        d_logits = np.nan_to_num(probs - labels).astype(probs.dtype) / max(
            len(labels), 1
        )
        d_hidden = d_logits[order, None] * weights["output"][1:, None]
        d_cells = np.zeros_like(cells)
        d_gates = np.empty_like(gates)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        local_grads = gates * (1 - gates)
        local_grads[..., 3 * self.width :] = 1 - candidate**2
        tanh_cells = np.tanh(cells)
        local_grads *= np.concatenate(
            [candidate, prev_cells, tanh_cells, input_gate], axis=2
        )
        hidden_wrt_cell = output_gate * (1 - tanh_cells**2)
        for prev_step, step in reversed(list(pairwise([None, *step_slices]))):
            d_cell = d_cells[:, step] + d_hidden[:, step] * hidden_wrt_cell[:, step]
            d_outputs = np.concatenate(
                [d_cell, d_cell, d_hidden[:, step], d_cell], axis=2
            )
            d_gates[:, step] = d_outputs * local_grads[:, step]
            if prev_step:
                prev_active = slice(
                    prev_step.start, prev_step.start + step.stop - step.start
                )
                d_cells[:, prev_active] = d_cell * forget_gate[:, step]
                d_hidden[:, prev_active] += d_gates[:, step] @ weights["recurrent"].mT

        d_dense = d_logits[:, None] * weights["output"][0]
        for indices, d_inputs in zip(order, d_gates @ weights["input"].mT):
            d_dense[indices] += d_inputs
        return {
            "dense": features.T @ (d_dense * (dense > 0)),
            "input": dense[order].mT @ d_gates,
            "recurrent": prev_hidden.mT @ d_gates,
            "bias": d_gates.sum(axis=1, keepdims=True),
            "output": np.vstack(
                [d_logits @ dense, *(d_logits[order][:, None] @ hidden)]
            ),
        }

    def _forward(
        self, features: np.ndarray, order: np.ndarray, step_slices: list[slice]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        weights, width = self.weights, self.width
        dense = np.maximum(features @ weights["dense"], 0)
        gates = dense[order] @ weights["input"] + weights["bias"]
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        states = np.zeros((4, 2, len(dense), width), dense.dtype)
        prev_hidden, prev_cells, hidden, cells = states
        for prev_step, step in pairwise([None, *step_slices]):
            if prev_step:
                prev_active = slice(
                    prev_step.start, prev_step.start + step.stop - step.start
                )
                states[:2, :, step] = states[2:, :, prev_active]
            preactivations = (
                gates[:, step] + prev_hidden[:, step] @ weights["recurrent"]
            )
            gates[:, step] = _sigmoid(preactivations)
            candidate[:, step] = np.tanh(preactivations[..., 3 * width :])
            cells[:, step] = (
                forget_gate[:, step] * prev_cells[:, step]
                + input_gate[:, step] * candidate[:, step]
            )
            hidden[:, step] = output_gate[:, step] * np.tanh(cells[:, step])
        logits = dense @ weights["output"][0]
        for indices, outputs, output_weights in zip(
            order, hidden, weights["output"][1:]
        ):
            logits[indices] += outputs @ output_weights
        return _sigmoid(logits), dense, gates, states
