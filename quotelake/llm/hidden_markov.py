"""Forward and backward algorithms for a hidden Markov model, vectorised over batches of sequences."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from quotelake.llm.batches import sizes_to_offsets, concat_ranges

# Emission pseudocounts per state, distributed by overall symbol frequency. Transitions use add-one smoothing.
_PRIOR_EMISSIONS = 1_000

# Number of buckets used to count a symbol's neighbours on each side.
NEIGHBOUR_GROUPS = 24

# Initial emission weight of symbols outside a state's cluster, relative to those inside it.
_NON_MEMBER_WEIGHT = 0.02

# Initial self-transition bias. Lower values learn topics slowly; much higher values miss word order.
_SELF_TRANSITION_PROB = 0.3

_CLUSTERING_STEPS = 20


def _to_time_major(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """Return the symbols in time-major order, the sequence index of each, and a slice per time step.

    Sequences are sorted by descending length, so those active at a step are a prefix of those at the previous step.
    """
    lengths = np.diff(bounds)
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    seq_ids = np.argsort(-lengths, kind="stable")[concat_ranges(0 * n_active, n_active)]
    steps = np.repeat(np.arange(len(n_active)), n_active)
    return (
        symbols[bounds[seq_ids] + steps],
        seq_ids,
        [slice(*span) for span in pairwise(sizes_to_offsets(n_active).tolist())],
    )


def neighbour_counts(
    symbols: np.ndarray, bounds: np.ndarray, symbol_count: int
) -> np.ndarray:
    """Return one row per symbol with bucketed counts of its left neighbours, then its right neighbours."""
    same_sequence = np.ones(len(symbols) - 1, bool)
    same_sequence[bounds[1:-1] - 1] = False
    left = symbols[:-1][same_sequence].astype(np.intp)
    right = symbols[1:][same_sequence].astype(np.intp)
    flat_indices = (
        symbol * NEIGHBOUR_GROUPS + neighbour % NEIGHBOUR_GROUPS
        for symbol, neighbour in ((right, left), (left, right))
    )
    side_counts = (
        np.bincount(indices, minlength=symbol_count * NEIGHBOUR_GROUPS)
        for indices in flat_indices
    )
    return np.hstack([counts.reshape(symbol_count, -1) for counts in side_counts])


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return weighted k-means labels, seeding each centroid with the point that has the largest weighted error."""
    centroids, distances = [], np.ones(len(points))
    for _ in range(n_clusters):
        centroids.append(points[np.argmax(weights * distances)])
        distances = np.minimum(distances, np.square(points - centroids[-1]).sum(axis=1))
    centroids = np.array(centroids)
    for _ in range(_CLUSTERING_STEPS):
        labels = np.argmin(
            np.square(centroids).sum(axis=1) - 2 * points @ centroids.T, axis=1
        )
        member_weights = (labels == np.arange(n_clusters)[:, None]) * weights
        centroids = (member_weights @ points + centroids) / (
            member_weights.sum(axis=1, keepdims=True) + 1
        )
    return labels


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM probabilities: ``initial[state]``, ``transitions[from_state, to_state]`` and ``emissions[symbol, state]``.

    Expected counts are stacked in one matrix: the rows of ``emissions``, then ``transitions``, then ``initial``.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_neighbours(
        cls, neighbours: np.ndarray, symbol_probs: np.ndarray, n_states: int
    ) -> "HiddenMarkovModel":
        """Initialise a model with each state biased towards one cluster of symbols with similar neighbours.

        With random initialisation, Baum-Welch plateaus for dozens of iterations before it learns any word order.
        """
        totals = neighbours.sum(axis=1)
        clusters = _weighted_kmeans(
            np.sqrt(neighbours / np.maximum(totals, 1)[:, None]), totals, n_states
        )
        emissions = symbol_probs[:, None] * np.where(
            clusters[:, None] == np.arange(n_states), 1, _NON_MEMBER_WEIGHT
        )
        uniform = np.full((n_states, n_states), 1 / n_states)
        transitions = (
            _SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _SELF_TRANSITION_PROB) * uniform
        )
        return cls(uniform[0], transitions, emissions / emissions.sum(axis=0))

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, symbol_probs: np.ndarray
    ) -> "HiddenMarkovModel":
        """Estimate a model from expected counts (the Baum-Welch M-step)."""
        emissions = (
            counts[: len(symbol_probs)] + _PRIOR_EMISSIONS * symbol_probs[:, None]
        )
        transitions = counts[len(symbol_probs) :] + 1
        transitions /= transitions.sum(axis=1, keepdims=True)
        return cls(transitions[-1], transitions[:-1], emissions / emissions.sum(axis=0))

    def no_counts(self) -> np.ndarray:
        return np.zeros(
            (len(self.emissions) + len(self.initial) + 1, len(self.initial))
        )

    def log10_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute each sequence's log10 likelihood over all state paths from the forward scaling factors."""
        symbols, seq_ids, steps = _to_time_major(symbols, bounds)
        scales = np.empty(len(symbols))
        ones = np.ones_like(self.initial)
        predicted = self.initial[None]
        for step in steps:
            forward = self.emissions.take(symbols[step], axis=0)
            forward *= predicted[: len(forward)]
            forward /= np.dot(forward, ones, out=scales[step])[:, None]
            predicted = forward.dot(self.transitions)
        return np.bincount(seq_ids, np.log10(scales), len(bounds) - 1)

    def expected_counts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute expected counts with the scaled forward-backward algorithm (the Baum-Welch E-step)."""
        symbols, _, steps = _to_time_major(symbols.astype(np.intp), bounds)
        transitions = self.transitions.astype(np.float32)
        ones = np.ones(len(self.initial), np.float32)
        emission_probs = self.emissions.astype(np.float32).take(symbols, axis=0)
        forward = np.empty_like(emission_probs)
        predicted = self.initial[None].astype(np.float32)
        for step in steps:
            predicted = predicted[: step.stop - step.start]
            emission_probs[step] /= ((emission_probs[step] * predicted) @ ones)[:, None]
            predicted = (
                np.multiply(emission_probs[step], predicted, out=forward[step])
                @ transitions
            )

        transition_sums = np.zeros_like(self.transitions)
        backward = np.ones_like(forward[steps[0]])
        occupancy = np.empty(forward.shape[::-1], np.float32)
        for t in reversed(range(len(steps))):
            step = steps[t]
            n_active = steps[t].stop - steps[t].start
            occupancy[:, step] = (forward[step] * backward[:n_active]).T
            if t:
                weighted_backward = emission_probs[step] * backward[:n_active]
                transition_sums += (
                    forward[steps[t - 1]][:n_active].T @ weighted_backward
                )
                backward[:n_active] = weighted_backward @ transitions.T
        emission_counts = np.stack(
            [
                np.bincount(symbols, weights, len(self.emissions))
                for weights in occupancy
            ],
            axis=1,
        )
        return np.vstack(
            [
                emission_counts,
                transition_sums * self.transitions,
                occupancy[:, steps[0]].sum(axis=1),
            ]
        )
