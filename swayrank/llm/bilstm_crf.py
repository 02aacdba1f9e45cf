"""A bidirectional LSTM with a linear-chain CRF output layer (Lample et al., 2016), in NumPy.

Batches hold equal-length sequences, laid out as (position, ..., sequence) so that every operation
is vectorized over the batch. The two directions are computed together on an axis of size 2.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_FORBIDDEN = -30.0


@dataclass(frozen=True)
class BiLstmCrf:
    """A BiLSTM-CRF sequence tagger.

    ``gates`` maps (embedding, hidden state, 1) to the input, forget, output and cell gates.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    learned_transitions: np.ndarray
    allowed: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_symbols: int,
        allowed: np.ndarray,
        rng: np.random.Generator,
        n_features: int = 6,
        n_hidden: int = 12,
    ) -> BiLstmCrf:
        """Randomly initialize a model. Tag ``j`` may follow tag ``i`` if ``allowed[i, j]``."""

        def normal(scale, *shape):
            return rng.normal(0, scale, shape).astype(np.float32)

        n_tags = len(allowed)
        gates = normal(0.2, 2, 4 * n_hidden, n_features + n_hidden + 1)
        gates[:, n_hidden : 2 * n_hidden, -1] = 1
        return cls(
            normal(0.5, n_features, n_symbols),
            gates,
            normal(0.2, 2, n_tags, n_hidden),
            normal(0, n_tags, 1),
            normal(0, n_tags, n_tags),
            allowed,
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.gates,
            self.output,
            self.output_bias,
            self.learned_transitions,
        ]

    @property
    def transitions(self) -> np.ndarray:
        return np.where(self.allowed, self.learned_transitions, _FORBIDDEN)

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Score every tag at every position. ``cache`` collects activations for backpropagation."""
        (seq_len, batch_size), n_features = symbols.shape, len(self.embedding)
        dtype = self.gates.dtype
        n_hidden = self.output.shape[2]
        inputs = np.zeros((2, self.gates.shape[2], batch_size), dtype)
        inputs[:, -1] = 1
        hidden = inputs[:, n_features:-1]
        cell = np.zeros((2, n_hidden, batch_size), dtype)
        gates = np.empty((2, 4 * n_hidden, batch_size), dtype)
        sigmoids, (i_gate, f_gate, o_gate, c_gate) = gates[:, : 3 * n_hidden], np.split(
            gates, 4, 1
        )
        scores = np.tile(self.output_bias, (seq_len, 1, batch_size))
        for fwd_pos, bwd_pos in zip(range(seq_len), reversed(range(seq_len))):
            self.embedding.take(symbols[fwd_pos], 1, inputs[0, :n_features], "wrap")
            self.embedding.take(symbols[bwd_pos], 1, inputs[1, :n_features], "wrap")
            np.tanh(np.matmul(self.gates, inputs, out=gates), out=gates)
            # (1 + tanh) / 2 is a sigmoid, so a single tanh call activates all four gates.
            sigmoids += 1
            sigmoids *= 0.5
            if cache is not None:
                cache.append((inputs.copy(), gates.copy(), cell.copy()))
            cell *= f_gate
            cell += np.multiply(i_gate, c_gate, out=c_gate)
            np.multiply(o_gate, np.tanh(cell, out=c_gate), out=hidden)
            logits = self.output @ hidden
            scores[fwd_pos] += logits[0]
            scores[bwd_pos] += logits[1]
        return scores

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags for each sequence using Viterbi decoding.

        Scores are relative to the all-zero path, and only paths that score higher are backtracked.
        """
        transitions = self.transitions - self.transitions[0, 0]
        scores = emissions - emissions[:, :1]
        for step in range(1, len(scores)):
            scores[step] += (scores[step - 1][:, None] + transitions[:, :, None]).max(
                axis=0
            )

        tags = np.zeros(emissions.shape[::2], np.int8)
        tagged_seqs = np.flatnonzero(scores[-1].max(axis=0) > 0)
        path_scores = scores.take(tagged_seqs, axis=2)
        next_scores = 0
        for step in reversed(range(len(scores))):
            tags[step, tagged_seqs] = best_tags = (
                path_scores[step] + next_scores
            ).argmax(axis=0)
            next_scores = transitions.take(best_tags, axis=1)
        return tags

    def loss_and_gradients(self, symbols: np.ndarray, tags: np.ndarray):
        """Return the negative log-likelihood of the tags and its gradient for each parameter."""
        cache: list = []
        emissions = self.emissions(symbols, cache)
        loss, d_emissions, d_transitions = _crf_loss(emissions, self.transitions, tags)
        inputs, gates, prev_cells = map(np.stack, zip(*cache))
        i_gate, f_gate, o_gate, c_gate = np.split(gates, 4, axis=2)
        tanh_cell = np.tanh(prev_cells * f_gate + i_gate * c_gate)

        d_logits = np.stack((d_emissions, d_emissions[::-1]), axis=1).astype(
            gates.dtype
        )
        d_hidden = self.output.swapaxes(1, 2) @ d_logits
        dh_dc = o_gate * (1 - tanh_cell * tanh_cell)
        d_gates = np.stack(
            (
                2 * i_gate * (1 - i_gate) * c_gate,
                2 * f_gate * (1 - f_gate) * prev_cells,
                2 * o_gate * (1 - o_gate) * tanh_cell,
                (1 - c_gate * c_gate) * i_gate,
            ),
            axis=2,
        )
        n_features = len(self.embedding)
        recurrent_weights = np.ascontiguousarray(
            self.gates[:, :, n_features:-1].swapaxes(1, 2)
        )
        d_gates_flat = d_gates.reshape(gates.shape)
        d_hidden_next = 0
        d_cell = 0
        for step in reversed(range(len(gates))):
            d_hidden_total = d_hidden[step] + d_hidden_next
            d_cell = d_cell + d_hidden_total * dh_dc[step]
            d_gates[step, :, :2] *= d_cell[:, None]
            d_gates[step, :, 2] *= d_hidden_total
            d_gates[step, :, 3] *= d_cell
            d_hidden_next = recurrent_weights @ d_gates_flat[step]
            d_cell = d_cell * f_gate[step]

        d_inputs = self.gates[:, :, :n_features].swapaxes(1, 2) @ d_gates_flat
        d_features = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
        n_symbols = self.embedding.shape[1]
        return loss, [
            np.stack(
                [
                    np.bincount(symbols.ravel(), row.ravel(), n_symbols)
                    for row in d_features
                ]
            ),
            (d_gates_flat @ inputs.swapaxes(2, 3)).sum(axis=0),
            (d_logits @ (o_gate * tanh_cell).swapaxes(2, 3)).sum(axis=0),
            d_emissions.sum(axis=(0, 2))[:, None],
            d_transitions * self.allowed,
        ]


def _crf_loss(emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray):
    """Compute the CRF loss and gradients with the scaled forward-backward algorithm.

    Gradients are expected counts minus observed counts.
    """
    max_scores = emissions.max(axis=1, keepdims=True).astype(np.float64)
    weights = np.exp(emissions - max_scores)
    trans_weights = np.exp(transitions.astype(np.float64))
    forward = weights.copy()
    scales = np.empty_like(max_scores)
    for step in range(len(weights)):
        if step:
            forward[step] *= trans_weights.T @ forward[step - 1]
        forward[step] /= forward[step].sum(axis=0, keepdims=True, out=scales[step])
    weights /= scales
    backward = np.ones_like(forward)
    for step in reversed(range(1, len(weights))):
        weights[step] *= backward[step]
        backward[step - 1] = trans_weights @ weights[step]

    observed = (tags[:, None] == np.arange(len(trans_weights))[:, None]).astype(
        np.float64
    )
    observed_trans = (observed[:-1] @ observed[1:].swapaxes(1, 2)).sum(axis=0)
    expected_trans = trans_weights * (forward[:-1] @ weights[1:].swapaxes(1, 2)).sum(
        axis=0
    )
    gold_score = (observed * emissions).sum() + (observed_trans * transitions).sum()
    loss = (np.log(scales) + max_scores).sum() - gold_score
    return float(loss), forward * backward - observed, expected_trans - observed_trans
