"""A small bidirectional LSTM in NumPy for binary classification of each element in a sequence.

Sequences are concatenated in one array and stepped through together, longest first, so no padding
is needed and a very long sequence costs only its own length.
"""

from collections.abc import Iterable

import numpy as np

from returnrisk.llm.words import lengths_to_offsets

Weights = dict[str, np.ndarray]
DIRECTIONS = ("forward", "backward")


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def init_matrix(rows: int, columns: int) -> np.ndarray:
        return rng.normal(0, rows**-0.5, (rows, columns)).astype(np.float32)

    weights = {
        "embed": init_matrix(input_size, 2 * hidden_size),
        "out": init_matrix(4 * hidden_size, 1)[:, 0],
    }
    for direction in DIRECTIONS:
        weights[f"{direction} input"] = init_matrix(2 * hidden_size, 4 * hidden_size)
        weights[f"{direction} state"] = init_matrix(hidden_size, 4 * hidden_size)
        weights[f"{direction} bias"] = np.repeat(np.float32([0, 1, 0, 0]), hidden_size)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _timestep_indices(lengths: np.ndarray, direction: str) -> list[np.ndarray]:
    """Return, for each timestep, the row indices of the sequences that are still active."""
    order = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    offsets = lengths_to_offsets(lengths)
    starts, stride = (
        (offsets[order], 1) if direction == "forward" else (offsets[order + 1] - 1, -1)
    )
    return [
        starts[:count] + stride * timestep
        for timestep, count in enumerate(active_counts)
    ]


def _run_direction(
    weights: Weights,
    direction: str,
    inputs: np.ndarray,
    lengths: np.ndarray,
    tape: list | None,
):
    """Compute the hidden states for one direction. Gate order: input, forget, output, candidate."""
    recurrent_weights = weights[f"{direction} state"]
    hidden_size = len(recurrent_weights)
    gate_inputs = inputs @ weights[f"{direction} input"] + weights[f"{direction} bias"]
    states = np.empty((len(inputs), hidden_size), inputs.dtype)
    hidden = cell = np.zeros((len(lengths), hidden_size), inputs.dtype)
    for rows in _timestep_indices(lengths, direction):
        prev_hidden = hidden[: len(rows)]
        prev_cell = cell[: len(rows)]
        gates = _sigmoid(gate_inputs[rows] + prev_hidden @ recurrent_weights)
        input_gate, forget_gate, output_gate, candidate = gates.reshape(
            -1, 4, hidden_size
        ).swapaxes(0, 1)
        cell = forget_gate * prev_cell + input_gate * (2 * candidate - 1)
        states[rows] = hidden = output_gate * (tanh_cell := np.tanh(cell))
        if tape is not None:
            tape.append((rows, gates, prev_hidden, prev_cell, tanh_cell))
    return states


def _backprop_through_time(
    recurrent_weights: np.ndarray, tape: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients with respect to each row's gate inputs and ``recurrent_weights``."""
    hidden_size = len(recurrent_weights)
    d_gate_inputs = np.empty((len(d_states), 4 * hidden_size), d_states.dtype)
    prev_states = np.empty_like(d_states)
    d_next_hidden, d_next_cell = np.zeros(
        (2, len(tape[0][0]), hidden_size), d_states.dtype
    )
    for rows, gates, prev_hidden, prev_cell, tanh_cell in reversed(tape):
        input_gate, forget_gate, output_gate, candidate = gates.reshape(
            -1, 4, hidden_size
        ).swapaxes(0, 1)
        d_hidden = d_states[rows] + d_next_hidden[: len(rows)]
        d_cell = d_hidden * output_gate * (1 - tanh_cell**2) + d_next_cell[: len(rows)]
        d_gates = [
            d_cell * (2 * candidate - 1),
            d_cell * prev_cell,
            d_hidden * tanh_cell,
            2 * d_cell * input_gate,
        ]
        d_gate_inputs[rows] = step_grad = (
            np.concatenate(d_gates, axis=1) * gates * (1 - gates)
        )
        prev_states[rows] = prev_hidden
        d_next_hidden[: len(rows)], d_next_cell[: len(rows)] = (
            step_grad @ recurrent_weights.T,
            d_cell * forget_gate,
        )
    return d_gate_inputs, prev_states.T @ d_gate_inputs


def _forward(
    weights: Weights, features: np.ndarray, lengths: np.ndarray, tapes: dict
) -> np.ndarray:
    """Return each row's embedding concatenated with its forward and backward hidden states."""
    embeddings = np.tanh(features @ weights["embed"])
    states = [
        _run_direction(weights, direction, embeddings, lengths, tapes.get(direction))
        for direction in DIRECTIONS
    ]
    return np.concatenate([embeddings, *states], axis=1)


def predict(weights: Weights, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row.

    ``features`` holds concatenated sequences with the given ``lengths``.
    """
    return _sigmoid(_forward(weights, features, lengths, {}) @ weights["out"])


def compute_gradients(
    weights: Weights, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss. Rows labelled NaN only provide context."""
    tapes = {direction: [] for direction in DIRECTIONS}
    activations = _forward(weights, features, lengths, tapes)
    d_logits = np.nan_to_num(_sigmoid(activations @ weights["out"]) - labels) / len(
        labels
    )
    embeddings = activations[:, : activations.shape[1] // 2]
    d_embeddings, d_all_states = np.split(np.outer(d_logits, weights["out"]), 2, axis=1)
    grads = {"out": d_logits @ activations}
    for direction, d_states in zip(DIRECTIONS, np.split(d_all_states, 2, axis=1)):
        d_gate_inputs, grads[f"{direction} state"] = _backprop_through_time(
            weights[f"{direction} state"], tapes[direction], d_states
        )
        grads[f"{direction} input"], grads[f"{direction} bias"] = (
            embeddings.T @ d_gate_inputs,
            d_gate_inputs.sum(axis=0),
        )
        d_embeddings = d_embeddings + d_gate_inputs @ weights[f"{direction} input"].T
    grads["embed"] = features.T @ (d_embeddings * (1 - embeddings**2))
    return grads


def train(
    weights: Weights, batches: Iterable[tuple], learning_rates: Iterable[float]
) -> Weights:
    """Run one Adam step per (features, lengths, labels) batch, at the matching learning rate."""
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step, (learning_rate, batch) in enumerate(
        zip(learning_rates, batches), start=1
    ):
        for name, grad in compute_gradients(weights, *batch).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * grad**2
            denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            weights[name] -= (
                learning_rate * first_moments[name] / (1 - 0.9**step) / denominator
            )
    return weights
