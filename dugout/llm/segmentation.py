"""Sum over all segmentations of words into the pieces of a fixed vocabulary, using the forward algorithm.

The algorithm is vectorised across words: each step is one array operation over all words that have a piece between
the same two byte positions.

Long words are split into several *spans*. A piece belongs to the span in which it begins and may extend into the
next, so a span has several entry and exit offsets, called *gates*. The forward algorithm computes a gate-to-gate
transfer matrix for each span, and the product of those matrices sums over all segmentations of the whole word.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dugout.llm.ragged import split_runs, to_space_delimited_bytes

# Sums are rescaled after this many bytes, so that products of probabilities do not underflow a double.
SPAN_BYTES = 32

_LATTICE_WIDTH = 32_768


class _Spans(NamedTuple):
    """Ordered byte ranges of ``text``, with each one's word index in ``owners``. Unsplit words have a single gate."""

    text: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    gates: int = 1


class _Arcs(NamedTuple):
    """Lattice arcs from byte ``begin`` to byte ``end``: the spans with a matching piece, and the ids of those pieces."""

    begin: int
    end: int
    spans: np.ndarray
    pieces: np.ndarray


class _Lattice(NamedTuple):
    """The segmentation lattice for the batch of spans selected by ``part``, with arcs sorted by start position."""

    part: slice
    owners: np.ndarray
    lengths: np.ndarray
    gates: int
    arcs: list[_Arcs]

    @property
    def exits(self) -> tuple[np.ndarray, np.ndarray]:
        """Index arrays that select the exit positions, by gate and span."""
        return self.lengths + np.arange(self.gates)[:, None], np.arange(
            len(self.owners)
        )

    def forward(
        self, weights: Iterable[np.ndarray], entry_weights: np.ndarray
    ) -> np.ndarray:
        """Return the total path weight per byte position and span, starting from ``entry_weights`` at the gates."""
        alpha = np.zeros(
            (
                self.lengths.max() + self.gates,
                len(self.owners),
                *entry_weights.shape[2:],
            )
        )
        alpha[: self.gates] = entry_weights
        for (begin, end, spans, _), weight in zip(self.arcs, weights):
            alpha[end, spans] = (
                alpha[end].take(spans, axis=0)
                + alpha[begin].take(spans, axis=0) * weight
            )
        return alpha

    def transfers(self, weights: Iterable[np.ndarray], num_models: int) -> np.ndarray:
        """Return a transfer matrix per span and model: the total path weight from each entry gate to each exit gate."""
        one_hot_entries = np.tile(np.eye(self.gates)[:, None, None, :], (num_models, 1))
        alpha = self.forward(
            (weight.reshape(-1, num_models, 1) for weight in weights), one_hot_entries
        )
        return np.moveaxis(alpha[self.exits], 0, -1)


def _safe_divide(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 for unreachable gates, where both operands are 0."""
    return part / np.where(whole > 0, whole, 1)


def _chain_transfer_matrices(
    transfers: Iterable[tuple[int, np.ndarray]], gates: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Multiply each word's matrices in order, yielding (word index, entry distribution, scale factor) per span."""
    for word_index, word_transfers in groupby(transfers, itemgetter(0)):
        gate_probs = np.eye(1, gates)
        for _, matrix in word_transfers:
            exit_weights = gate_probs @ matrix
            scale_factor = exit_weights.sum(axis=-1, keepdims=True)
            yield word_index, gate_probs, scale_factor.ravel()
            gate_probs = exit_weights / scale_factor


class Vocabulary:
    """A trie of the given byte strings and all single bytes. Words are matched with their leading space."""

    def __init__(self, pieces: Iterable[bytes]):
        valid_pieces = {
            piece for piece in pieces if piece and b" " not in piece[1:]
        } | {bytes([byte]) for byte in range(256)}
        self.pieces = sorted(valid_pieces)
        # In breadth-first order, a single byte's node id equals its value and each node's children are contiguous.
        nodes = sorted(
            {piece[: end + 1] for piece in valid_pieces for end in range(len(piece))},
            key=lambda n: (len(n), n),
        )
        node_ids = {node: node_id for node_id, node in enumerate(nodes)}
        self._parents = np.array(
            [node_ids[node[:-1]] for node in nodes[256:]], np.int32
        )
        self._last_bytes = np.array([node[-1] for node in nodes[256:]], np.uint8)
        self._before_children = 255 + np.searchsorted(
            self._parents, np.arange(len(nodes))
        )
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return the marginal log-likelihood over all segmentations, per word and column of piece ``probabilities``."""
        num_models = probabilities.shape[1]
        totals = np.zeros((len(words), num_models))

        def compute_transfers(lattice: _Lattice) -> np.ndarray:
            return lattice.transfers(
                (probabilities.take(arcs.pieces, axis=0) for arcs in lattice.arcs),
                num_models,
            )

        unsplit_spans, split_spans = self._spans(words)
        for lattice in self._lattices(unsplit_spans, num_models):
            totals[lattice.owners] = np.log(compute_transfers(lattice)[:, :, 0, 0])
        steps = (
            step
            for lattice in self._lattices(split_spans, num_models)
            for step in zip(lattice.owners, compute_transfers(lattice))
        )
        for word_index, _, scale_factor in _chain_transfer_matrices(
            steps, split_spans.gates
        ):
            totals[word_index] += np.log(scale_factor)
        return totals

    def expected_counts(
        self,
        words: pa.Array,
        counts: np.ndarray,
        columns: np.ndarray,
        probabilities: np.ndarray,
    ) -> np.ndarray:
        """Compute expected piece counts with forward-backward, using each word's own column of ``probabilities``."""
        expected = np.zeros(probabilities.size)

        def get_flat_indices(lattice: _Lattice) -> list[np.ndarray]:
            return [
                arcs.pieces * probabilities.shape[1]
                + columns[lattice.owners[arcs.spans]]
                for arcs in lattice.arcs
            ]

        def compute_transfers(lattice: _Lattice) -> np.ndarray:
            return lattice.transfers(
                map(probabilities.take, get_flat_indices(lattice)), 1
            )[:, 0]

        for spans in self._spans(words):
            entry_probs, exit_probs = self._gate_shares(spans, compute_transfers)
            for lattice in self._lattices(spans):
                flat_indices = get_flat_indices(lattice)
                alpha = lattice.forward(
                    map(probabilities.take, flat_indices), entry_probs[lattice.part].T
                )
                beta = np.zeros(alpha.shape)
                beta[lattice.exits] = counts[lattice.owners] * _safe_divide(
                    exit_probs[lattice.part].T, alpha[lattice.exits]
                )
                for (begin, end, span_indices, _), prob_indices in zip(
                    reversed(lattice.arcs), reversed(flat_indices)
                ):
                    suffix_weights = (
                        probabilities.take(prob_indices) * beta[end, span_indices]
                    )
                    beta[begin, span_indices] += suffix_weights
                    np.add.at(
                        expected,
                        prob_indices,
                        alpha[begin, span_indices] * suffix_weights,
                    )
        return expected.reshape(probabilities.shape)

    @cached_property
    def _child_ranks(self) -> np.ndarray:
        """The trie's transition table: the 1-based child rank per node and byte, or 0 if there is no such child."""
        ranks = np.zeros((len(self._piece_at), 256), np.uint8)
        children = np.arange(256, len(ranks))
        ranks[self._parents, self._last_bytes] = (
            children - self._before_children[self._parents]
        )
        return ranks

    def _gate_shares(
        self, spans: _Spans, compute_transfers: Callable[[_Lattice], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised entry weights and the posterior exit probabilities, by span and gate.

        The backward pass multiplies the probabilities P(entry | exit), which unlike raw weights cannot underflow.
        """
        if spans.gates == 1:
            return (np.ones((len(spans.owners), 1)),) * 2

        def compute_gate_probs(steps: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
            return np.concatenate(
                [
                    gate_probs
                    for _, gate_probs, _ in _chain_transfer_matrices(steps, spans.gates)
                ]
            )

        def iter_backward_steps(
            entry_probs: np.ndarray,
        ) -> Iterator[tuple[int, np.ndarray]]:
            for lattice in self._lattices(spans, direction=-1):
                path_weights = (
                    compute_transfers(lattice).mT * entry_probs[lattice.part, None, :]
                )
                yield from zip(
                    lattice.owners[::-1],
                    _safe_divide(
                        path_weights, path_weights.sum(axis=-1, keepdims=True)
                    )[::-1],
                )

        entry_probs = compute_gate_probs(
            step
            for lattice in self._lattices(spans)
            for step in zip(lattice.owners, compute_transfers(lattice))
        )
        return entry_probs, compute_gate_probs(iter_backward_steps(entry_probs))[::-1]

    def _spans(self, words: pa.Array) -> tuple[_Spans, _Spans]:
        """Return the single-span words and the spans of longer words, with as many gates as their pieces need."""
        text, offsets = to_space_delimited_bytes(words)
        word_indices, starts, lengths = split_runs(np.diff(offsets), SPAN_BYTES)
        starts += offsets[word_indices]
        is_split = np.diff(offsets)[word_indices] > SPAN_BYTES
        unsplit_spans, split_spans = (
            _Spans(text, word_indices[mask], starts[mask], lengths[mask])
            for mask in (~is_split, is_split)
        )
        max_end = max(
            (
                arcs.end
                for lattice in self._lattices(split_spans)
                for arcs in lattice.arcs
            ),
            default=SPAN_BYTES,
        )
        return unsplit_spans, split_spans._replace(gates=max_end - SPAN_BYTES + 1)

    def _lattices(
        self, spans: _Spans, num_models: int = 1, direction: int = 1
    ) -> Iterator[_Lattice]:
        """Yield lattices for ``spans`` in batches sized to bound the memory of the sums over all gates and models."""
        batch_size = max(1, _LATTICE_WIDTH // (num_models * spans.gates))
        for part in (
            slice(start, start + batch_size)
            for start in range(0, len(spans.owners), batch_size)[::direction]
        ):
            arcs = list(self._arcs(spans.text, spans.starts[part], spans.lengths[part]))
            yield _Lattice(
                part, spans.owners[part], spans.lengths[part], spans.gates, arcs
            )

    def _arcs(
        self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[_Arcs]:
        """Yield arcs for all trie matches. No piece has a space after its first byte, so matches stop at word ends."""
        for begin in range(lengths.max()):
            spans = np.flatnonzero(lengths > begin)
            end = begin + 1
            nodes = text[starts[spans] + begin].astype(np.int64)
            while len(spans):
                pieces = self._piece_at[nodes]
                if len(matches := np.flatnonzero(pieces >= 0)):
                    yield _Arcs(begin, end, spans[matches], pieces[matches])
                ranks = self._child_ranks.take(nodes * 256 + text[starts[spans] + end])
                active = np.flatnonzero(ranks)
                spans = spans[active]
                nodes = self._before_children[nodes[active]] + ranks[active]
                end = end + 1
