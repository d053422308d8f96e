"""A NumPy GRU language model over symbols, with a class-factored softmax.

Symbol ``s`` is member ``s % class_size`` of class ``s // class_size``. Its probability is
P(class) * P(member | class), which replaces one large softmax with two small ones.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from stakescope.llm.arrays import batch_by_weight, lengths_to_offsets

# End-of-document symbol. It is also the first input of the next document, with a zero hidden state.
END = 0

SCORED_AT_ONCE = 4_096


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. Each update covers ``window`` time steps of ``lanes`` sequences."""

    hidden: int = 16
    classes: int = 16
    class_size: int = 32
    window: int = 12
    lanes: int = 320

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        return [
            (3, self.symbols, self.hidden),
            (3, self.hidden, self.hidden),
            (self.classes, self.hidden + 1),
            (self.classes, self.class_size, self.hidden + 1),
        ]


def _softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log probability of each column's target row.

    ``logits`` is overwritten in place with the gradient of the cross-entropy loss.
    """
    flat_logits = logits.reshape(-1)
    target_idx = targets * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = flat_logits[target_idx]
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / exp_sums
    flat_logits[target_idx] -= 1
    return target_logits - np.log(exp_sums)


class Network:
    """A GRU whose parameters are named views into one flat ``weights`` vector.

    Gates are ordered update, reset, candidate. The last column of each output layer is its bias.
    """

    def __init__(self, architecture: Architecture, weights: np.ndarray | None = None):
        offsets = lengths_to_offsets(
            [math.prod(shape) for shape in architecture.shapes]
        )
        self.architecture = architecture
        self.weights = np.zeros(offsets[-1], np.float32) if weights is None else weights
        views = map(
            np.reshape, np.split(self.weights, offsets[1:-1]), architecture.shapes
        )
        self.from_input, self.from_state, self.to_class, self.to_member = views

    def __reduce__(self):
        return Network, (self.architecture, self.weights)

    @classmethod
    def from_frequencies(
        cls, architecture: Architecture, frequencies: np.ndarray
    ) -> "Network":
        """Initialize output biases from unigram ``frequencies``, so training only adds context."""
        network = cls(architecture)
        network.weights[:] = np.random.default_rng(0).normal(
            0, 0.1, len(network.weights)
        )
        # Bias the update gate so that the hidden state is retained from the start of training.
        network.from_input[0] += 1
        freqs_by_class = frequencies.reshape(architecture.classes, -1)
        class_totals = freqs_by_class.sum(axis=1, keepdims=True)
        network.to_class[:, -1:] = np.log(class_totals / class_totals.sum())
        network.to_member[..., -1] = np.log(freqs_by_class / class_totals)
        return network

    def _step(self, state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each sequence's next state, gate activations and reset-gated recurrent term."""
        gates = self.from_input.take(symbols, axis=1)
        recurrent = state @ self.from_state
        sigmoid_gates, candidate = gates[:2], gates[2]
        sigmoid_gates += recurrent[:2]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        gated_recurrent = gates[1] * recurrent[2]
        np.tanh(candidate + gated_recurrent, out=candidate)
        return candidate + gates[0] * (state - candidate), gates, gated_recurrent

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None
    ):
        """Return the log probability of each target.

        If ``gradient`` is given, the output layer gradients are written to it, and ``states`` is
        overwritten with the gradient of the loss with respect to the states.
        """
        order = np.argsort(targets, kind="stable")
        sorted_states = np.ones(
            (len(states), self.architecture.hidden + 1), states.dtype
        )
        sorted_states[:, :-1] = states.take(order, axis=0)
        classes, members = np.divmod(
            targets[order].astype(np.int64), self.architecture.class_size
        )
        bounds = pairwise(lengths_to_offsets(np.bincount(classes)).tolist())
        class_spans = [
            (class_id, slice(a, b)) for class_id, (a, b) in enumerate(bounds) if b > a
        ]

        class_logits = self.to_class @ sorted_states.T
        member_logits = np.empty(
            (self.architecture.class_size, len(states)), states.dtype
        )
        for class_id, span in class_spans:
            np.matmul(
                self.to_member[class_id],
                sorted_states[span].T,
                out=member_logits[:, span],
            )
        log_probs = np.empty(len(states))
        log_probs[order] = _softmax(class_logits, classes) + _softmax(
            member_logits, members
        )
        if gradient is None:
            return log_probs

        d_states = np.empty_like(sorted_states)
        for class_id, span in class_spans:
            np.matmul(
                member_logits[:, span],
                sorted_states[span],
                out=gradient.to_member[class_id],
            )
            np.matmul(
                member_logits[:, span].T, self.to_member[class_id], out=d_states[span]
            )
        gradient.to_class[:] = class_logits @ sorted_states
        d_states += class_logits.T @ self.to_class
        states[order] = d_states[:, :-1]
        return log_probs

    def backpropagate(
        self, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[float, "Network", np.ndarray]:
        """Return the summed loss, gradient and final state for a window of shape (time, batch).

        This is truncated backpropagation through time: ``state`` is carried over from the previous
        window, but no gradient flows back into that window.
        """
        hidden_size, cache = self.architecture.hidden, []
        states = np.empty((*inputs.shape, hidden_size), state.dtype)
        for step, symbols in enumerate(inputs):
            prev_state = state.copy()
            prev_state[symbols == END] = 0
            state, gates, gated_recurrent = self._step(prev_state, symbols)
            states[step] = state
            cache.append((prev_state, gates, gated_recurrent))

        gradient = Network(self.architecture, np.zeros_like(self.weights))
        loss = -self._predict(
            states.reshape(-1, hidden_size), targets.ravel(), gradient
        ).sum()
        recurrent_weights_t = self.from_state.mT.copy()

        d_gates = np.empty((3, *states.shape), state.dtype)
        d_state = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            prev_state, (update, reset, candidate), gated_recurrent = cache[step]
            d_state += states[step]
            d_carry = d_state * update
            d_candidate_out = d_state - d_carry
            d_candidate = d_candidate_out * (1 - candidate * candidate)
            d_update = d_candidate_out * update * (prev_state - candidate)
            d_reset = d_candidate * gated_recurrent * (1 - reset)
            d_gates[:, step] = deltas = np.stack([d_update, d_reset, d_candidate])
            deltas[2] *= reset
            gradient.from_state += prev_state.T @ deltas
            d_state = d_carry + (deltas @ recurrent_weights_t).sum(axis=0)
            d_state[inputs[step] == END] = 0

        flat_idx = (
            inputs.reshape(-1, 1).astype(np.int64) * hidden_size
            + np.arange(hidden_size)
        ).ravel()
        for d_embedding, deltas in zip(gradient.from_input, d_gates):
            d_embedding[:] = np.bincount(
                flat_idx, deltas.ravel(), d_embedding.size
            ).reshape(d_embedding.shape)
        return loss, gradient, state

    def train(self, streams: Iterable[np.ndarray], rate: float) -> int:
        """Run one epoch of Adam over streams of whole documents; return the number of symbols seen.

        Each stream is split into parallel sequences, and wraps around to pad the end of the batch.
        """
        window = self.architecture.window
        max_batch_size = self.architecture.lanes
        moment1 = np.zeros_like(self.weights)
        moment2 = np.zeros_like(self.weights)
        num_updates = num_symbols = 0
        for stream in streams:
            batch_size = min(max_batch_size, -(-len(stream) // window))
            shape = batch_size, -(-len(stream) // batch_size)
            inputs, targets = (
                np.resize(seq, shape).T.copy() for seq in (np.roll(stream, 1), stream)
            )
            state = np.zeros((batch_size, self.architecture.hidden), np.float32)
            for start in range(0, len(inputs), window):
                steps = slice(start, start + window)
                _, gradient, state = self.backpropagate(
                    state, inputs[steps], targets[steps]
                )
                # The epsilon keeps the moments of unused weights out of the slow subnormal range.
                grad = gradient.weights + np.float32(1e-12)
                num_updates = num_updates + 1
                moment1 += 0.1 * (grad - moment1)
                moment2 += 0.01 * (grad * grad - moment2)
                step_size = (
                    rate * math.sqrt(1 - 0.99**num_updates) / (1 - 0.9**num_updates)
                )
                self.weights -= (
                    step_size
                    / math.sqrt(1 + num_updates / 50)
                    * moment1
                    / (np.sqrt(moment2) + 1e-3)
                )
            num_symbols += len(stream)
        return num_symbols

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each document, whose last symbol must be ``END``.

        Documents are processed as one batch, sorted by descending length, and each keeps its hidden
        state across windows until it ends.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts = offsets[order]
        totals = np.zeros(len(order))
        batch_sizes = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )

        def iter_steps():
            state = np.zeros((len(order), self.architecture.hidden), self.weights.dtype)
            last_symbols = np.full(len(order), END)
            for step, batch_size in enumerate(batch_sizes.tolist()):
                state = self._step(state[:batch_size], last_symbols[:batch_size])[0]
                last_symbols = symbols[starts[:batch_size] + step]
                yield order[:batch_size], state, last_symbols

        for window in batch_by_weight(
            iter_steps(), lambda step_output: len(step_output[0]), SCORED_AT_ONCE
        ):
            doc_idx, states, targets = map(np.concatenate, zip(*window))
            totals += np.bincount(doc_idx, self._predict(states, targets), len(totals))
        return totals
