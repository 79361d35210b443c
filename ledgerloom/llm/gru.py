"""A bidirectional gated recurrent unit (GRU) network for per-byte classification.

Texts are split into sequences of ``SEQUENCE_BYTES`` bytes, so one vectorized operation advances thousands of
sequences and a long text needs no more time steps than a short one. Each sequence starts from a zero hidden state
in both directions, during both training and inference. Sequence arrays have the shape (position, sequence).
"""

from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import counts_to_offsets, concat_ranges

SEQUENCE_BYTES = 64
# Pads the last sequence of a text. This byte never occurs in UTF-8.
PAD = 0xFF


class Weights(NamedTuple):
    """GRU parameters. Gate order is update, reset, candidate; direction order is forward, backward."""

    inputs: np.ndarray  # (gate, direction and byte, hidden)
    recurrent: np.ndarray  # (gate, direction, hidden, hidden)
    output: np.ndarray  # (direction, class, hidden)
    bias: np.ndarray  # (class, 1)


class _StepActivations(NamedTuple):
    state: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    candidate: np.ndarray
    recalled: np.ndarray


def build_padded_sequences(
    data: np.ndarray, text_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split concatenated texts into padded sequences. Also return the sequence count per text, which is at least 1."""
    sequence_counts = np.maximum(-(-text_lengths // SEQUENCE_BYTES), 1)
    padded = np.full(sequence_counts.sum() * SEQUENCE_BYTES, PAD, np.uint8)
    padded[
        concat_ranges(
            counts_to_offsets(sequence_counts)[:-1] * SEQUENCE_BYTES, text_lengths
        )
    ] = data
    return padded.reshape(-1, SEQUENCE_BYTES).T, sequence_counts


def predict_position_probabilities(
    weights: Weights, sequences: np.ndarray
) -> np.ndarray:
    """Return class probabilities with the shape (position, class, sequence). Padding positions are all 0."""
    return _forward(weights, sequences, tape=None)


def train(
    sequences: np.ndarray,
    labels: np.ndarray,
    class_count: int,
    hidden_size: int,
    steps: int,
) -> Weights:
    """Train the network to predict a sequence's label at every byte, using Adam on random mini-batches."""
    rng = np.random.default_rng(0)
    weights = init_weights(class_count, hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(sequences.shape[1], size=96)
        learning_rate = 0.04 * min(1, 2 * (1 - step / (steps + 1)))
        grads = compute_gradients(
            weights, sequences[:, batch_indices], labels[batch_indices]
        )
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return weights


def init_weights(
    class_count: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(std: float, *shape: int) -> np.ndarray:
        return rng.normal(0, std, shape).astype(np.float32)

    inputs = sample_normal(0.1, 3, 2 * 256, hidden_size)
    # Bias the update gate so hidden states change slowly at first. On padding it saturates at 0 and gets no gradient.
    inputs[0] -= 1
    inputs[0, [PAD, 256 + PAD]] = -1e4
    recurrent = sample_normal(hidden_size**-0.5, 3, 2, hidden_size, hidden_size)
    return Weights(
        inputs,
        recurrent,
        sample_normal(hidden_size**-0.5, 2, class_count, hidden_size),
        sample_normal(0, class_count, 1),
    )


def compute_gradients(
    weights: Weights, sequences: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean per-byte cross-entropy loss using backpropagation through time."""
    tape: list[_StepActivations] = []
    logit_grads = _forward(weights, sequences, tape)
    logit_grads[:, labels, np.arange(len(labels))] -= sequences != PAD
    logit_grads /= max(np.count_nonzero(sequences != PAD), 1)
    logit_grads_by_direction = np.stack([logit_grads, logit_grads[::-1]], axis=1)

    states, update, reset, candidate, recurrent_proj = (
        np.stack(values) for values in zip(*tape)
    )
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    # Partial derivatives of the hidden state with respect to each gate's input and recurrent projections.
    d_candidate = update * (1 - candidate**2)
    d_gates = [
        (candidate - prev_states) * update * (1 - update),
        d_candidate * recurrent_proj * reset * (1 - reset),
    ]
    d_input = np.stack([*d_gates, d_candidate])
    d_recurrent = np.stack([*d_gates, d_candidate * reset])

    state_grads = logit_grads_by_direction.swapaxes(-1, -2) @ weights.output
    recurrent_transposed = np.ascontiguousarray(weights.recurrent.swapaxes(-1, -2))
    for position in range(len(sequences) - 1, 0, -1):
        grad_via_gates = (
            (d_recurrent[:, position] * state_grads[position]) @ recurrent_transposed
        ).sum(axis=0)
        state_grads[position - 1] += grad_via_gates + state_grads[position] * (
            1 - update[position]
        )

    hidden_size = states.shape[-1]
    flat_indices = (
        _get_input_indices(sequences)[..., None] * hidden_size + np.arange(hidden_size)
    ).ravel()
    input_grads = [
        np.bincount(flat_indices, grad.ravel(), weights.inputs[0].size)
        for grad in d_input * state_grads
    ]
    return Weights(
        inputs=np.reshape(input_grads, weights.inputs.shape),
        recurrent=(prev_states.swapaxes(-1, -2) @ (d_recurrent * state_grads)).sum(
            axis=1
        ),
        output=(logit_grads_by_direction @ states).sum(axis=0),
        bias=logit_grads.sum(axis=(0, 2))[:, None],
    )


def _get_input_indices(sequences: np.ndarray) -> np.ndarray:
    """Return row indices into ``Weights.inputs`` with the shape (step, direction, sequence)."""
    forward = sequences.astype(np.intp, order="C")
    return np.stack([forward, forward[::-1] + 256], axis=1)


def _forward(
    weights: Weights, sequences: np.ndarray, tape: list[_StepActivations] | None
) -> np.ndarray:
    _, class_count, hidden_size = weights.output.shape
    state = np.zeros((2, sequences.shape[1], hidden_size), weights.output.dtype)
    logits = (
        np.zeros((len(sequences), class_count, sequences.shape[1]), state.dtype)
        + weights.bias
    )
    for position, input_indices in enumerate(_get_input_indices(sequences)):
        activations = _forward_step(weights, state, input_indices)
        state = activations.state
        forward_logits, backward_logits = weights.output @ state.swapaxes(1, 2)
        logits[position] += forward_logits
        logits[-1 - position] += backward_logits
        if tape is not None:
            tape.append(activations)
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs *= (sequences != PAD)[:, None] / probs.sum(axis=1, keepdims=True)
    return probs


def _forward_step(
    weights: Weights, state: np.ndarray, input_indices: np.ndarray
) -> _StepActivations:
    """Run one time step in both directions, using in-place operations and a faster tanh-based sigmoid."""
    input_proj = weights.inputs.take(input_indices, axis=1)
    recurrent_proj = state @ weights.recurrent
    gates, candidate = input_proj[:2], input_proj[2]
    gates += recurrent_proj[:2]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    update, reset = gates
    candidate += np.multiply(reset, recurrent_proj[2], out=recurrent_proj[0])
    np.tanh(candidate, out=candidate)
    next_state = candidate - state
    next_state *= update
    next_state += state
    return _StepActivations(next_state, update, reset, candidate, recurrent_proj[2])
