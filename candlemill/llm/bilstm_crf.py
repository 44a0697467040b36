"""A small bidirectional LSTM with a CRF output layer (Huang, Xu and Yu, 2015), in NumPy.

Uses BIO tagging: tag 0 is outside, and tags ``2k + 1`` and ``2k + 2`` begin and continue a span of
type ``k``. Arrays are time-major with the batch of windows on the last axis, so each time step is a
few large vectorized operations. Both directions are computed in the same step.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_FORBIDDEN = -1e4


class Network(NamedTuple):
    """BiLSTM-CRF parameters. ``cells`` and ``readout`` hold one weight matrix per direction.

    A cell's input is the symbol embedding, the previous hidden state and a constant 1 for the bias.
    Its rows are the input, forget and output gates and the candidate values. ``transitions[a, b]``
    is the score of moving from tag a to tag b.
    """

    embedding: np.ndarray
    cells: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls,
        vocab_size: int,
        num_span_types: int,
        width: int,
        hidden: int,
        seed: int = 0,
    ) -> "Network":
        """Initialize a network with embedding size ``width`` and ``hidden`` units per direction."""
        rng = np.random.RandomState(seed)
        num_tags = 2 * num_span_types + 1
        cells = rng.normal(
            0, 0.5 / np.sqrt(width + hidden), (2, 4 * hidden, width + hidden + 1)
        )
        cells[:, hidden : 2 * hidden, -1] = 0.5
        transitions = np.zeros((num_tags, num_tags))
        for inside_tag in range(2, num_tags, 2):
            transitions[:, inside_tag] = _FORBIDDEN
            transitions[inside_tag - 1 : inside_tag + 1, inside_tag] = 0
        readout = rng.normal(0, 0.3, (2, num_tags, hidden + 1))
        params = rng.normal(0, 0.5, (width, vocab_size)), cells, readout, transitions
        return cls(*(param.astype(np.float32) for param in params))


def best_tags(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Return the Viterbi tag sequence for each window. ``symbols`` has shape (time, window)."""
    emissions = compute_emissions(network, symbols)
    transitions = network.transitions
    candidate_windows = np.flatnonzero(_max_gain_bound(emissions, transitions) >= 0)
    tags = np.zeros(symbols.shape, np.int8)
    if len(candidate_windows):
        tags[:, candidate_windows] = viterbi(
            emissions.take(candidate_windows, axis=2), transitions
        )
    return tags


def _max_gain_bound(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a per-window upper bound on the score gain of any run of span tags over outside tags.

    A negative bound, as in nearly all plain text, means that the all-outside sequence is optimal.
    """
    relative_transitions = transitions - transitions[0, 0]
    # Add each tag's exit score up front; the next tag's entry score cancels it if the run continues.
    exit_scores = relative_transitions[:, :1]
    entry_scores = (relative_transitions - exit_scores).max(axis=0)[:, None]
    gains = emissions[:, 1:] - emissions[:, :1]
    gains[1:] += (entry_scores + exit_scores)[1:]
    gains[0] += exit_scores[1:]
    gains[-1] -= np.minimum(exit_scores[1:], 0)
    continue_gains = gains.max(axis=1)
    begin_gains = gains[:, ::2].max(axis=1)
    begin_gains[0] = continue_gains[0]
    prefix_sums = np.cumsum(continue_gains, axis=0)
    return (prefix_sums + np.maximum.accumulate(begin_gains - prefix_sums)).max(axis=0)


def compute_emissions(
    network: Network, symbols: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Compute BiLSTM emission scores, saving activations to ``tape`` for backpropagation if given."""
    embedding, cells, readout, _ = network
    (seq_len, batch_size), width, hidden = (
        symbols.shape,
        len(embedding),
        cells.shape[1] // 4,
    )
    inputs = embedding.take(symbols, axis=1)
    emissions = np.zeros((seq_len, readout.shape[1], batch_size), cells.dtype)
    state = np.zeros((2, cells.shape[2], batch_size), cells.dtype)
    state[:, -1] = 1
    cell_state = np.zeros((2, hidden, batch_size), cells.dtype)
    gates = np.empty((2, 4 * hidden, batch_size), cells.dtype)
    buffer = np.empty_like(cell_state)
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    sigmoid_gates = gates[:, : 3 * hidden]
    for step in range(seq_len):
        state[0, :width], state[1, :width] = inputs[:, step], inputs[:, -1 - step]
        np.tanh(np.matmul(cells, state, out=gates), out=gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        if tape is not None:
            tape.append((state.copy(), gates.copy(), cell_state.copy()))
        cell_state *= forget_gate
        cell_state += np.multiply(input_gate, candidate, out=buffer)
        np.multiply(
            output_gate, np.tanh(cell_state, out=buffer), out=state[:, width:-1]
        )
        forward, backward = readout @ state[:, width:]
        emissions[step] += forward
        emissions[-1 - step] += backward
    return emissions


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each window's tag sequence with the highest total emission and transition score."""
    best_scores = np.array(emissions, order="C")
    for step in range(1, len(emissions)):
        best_scores[step] += (
            best_scores[step - 1, :, None] + transitions[:, :, None]
        ).max(axis=0)
    tags = np.empty((len(emissions), emissions.shape[2]), np.intp)
    tags[-1] = best_scores[-1].argmax(axis=0)
    for step in range(len(emissions) - 2, -1, -1):
        tags[step] = (best_scores[step] + transitions[:, tags[step + 1]]).argmax(axis=0)
    return tags


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> Network:
    """Run one Adam step per batch of symbols and tags, using the given learning rates."""
    network = Network(*map(np.copy, network))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, ((symbols, tags), lr) in enumerate(zip(batches, learning_rates), 1):
        _, grads = loss_and_gradient(network, symbols, tags)
        grad_norm = np.sqrt(sum((grad**2).sum() for grad in grads))
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad = grad / max(grad_norm, 1)
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network


def loss_and_gradient(
    network: Network, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Network]:
    """Compute the negative log-likelihood of ``tags`` and its gradient by backpropagation."""
    tape, width = [], len(network.embedding)
    emissions = compute_emissions(network, symbols, tape)
    loss, d_emissions, d_transitions = _crf_loss(emissions, network.transitions, tags)

    # From here on, the time axis follows each direction's processing order.
    states, gates, prev_cell_states = map(np.stack, zip(*tape))
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    cell_tanh = np.tanh(prev_cell_states * forget_gate + input_gate * candidate)
    d_emissions = np.stack([d_emissions, d_emissions[::-1]], axis=1)
    d_outputs = network.readout[:, :, :-1].swapaxes(1, 2) @ d_emissions
    dh_dc = output_gate * (1 - cell_tanh**2)
    local_grads = 2 * gates * (1 - gates)
    local_grads[:, :, -candidate.shape[2] :] = 1 - candidate**2
    d_gates = local_grads * np.concatenate(
        [candidate, prev_cell_states, cell_tanh, input_gate], axis=2
    )
    d_states = np.empty_like(states)
    dh_next = 0
    dc = 0
    for step in reversed(range(len(states))):
        dh = d_outputs[step] + dh_next
        dc = dc + dh * dh_dc[step]
        d_gates[step] *= np.concatenate([dc, dc, dh, dc], axis=1)
        d_states[step] = network.cells.swapaxes(1, 2) @ d_gates[step]
        dh_next = d_states[step, :, width:-1]
        dc = dc * forget_gate[step]

    d_inputs = (d_states[:, 0, :width] + d_states[::-1, 1, :width]).swapaxes(0, 1)
    vocab_size = network.embedding.shape[1]
    d_embedding = np.stack(
        [np.bincount(symbols.ravel(), row.ravel(), vocab_size) for row in d_inputs]
    )
    outputs = np.concatenate([output_gate * cell_tanh, states[:, :, -1:]], axis=2)
    d_cells = (d_gates @ states.swapaxes(2, 3)).sum(axis=0)
    d_readout = (d_emissions @ outputs.swapaxes(2, 3)).sum(axis=0)
    return loss, Network(d_embedding, d_cells, d_readout, d_transitions)


def _crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its emission and transition gradients using scaled forward-backward."""
    shifted = emissions - emissions.max(axis=1, keepdims=True)
    exp_emit = np.exp(shifted, dtype=np.float64)
    exp_trans = np.exp(transitions, dtype=np.float64)
    forward = exp_emit.copy()
    backward = np.ones_like(exp_emit)
    scales = np.empty(tags.shape)
    for step in range(len(emissions)):
        if step:
            forward[step] *= exp_trans.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    exp_emit /= scales[:, None]
    for step in range(len(emissions) - 2, -1, -1):
        backward[step] = exp_trans @ (exp_emit[step + 1] * backward[step + 1])

    gold = (tags[:, None] == np.arange(len(exp_trans))[:, None]).astype(np.float64)
    observed_counts = (gold[:-1] @ gold[1:].swapaxes(1, 2)).sum(axis=0)
    expected_counts = exp_trans * (
        forward[:-1] @ (exp_emit * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (gold * shifted).sum()
        - (observed_counts * transitions).sum()
    )
    return (
        loss,
        (forward * backward - gold).astype(emissions.dtype),
        expected_counts - observed_counts,
    )
