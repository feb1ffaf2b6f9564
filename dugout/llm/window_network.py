"""A small neural network that predicts a masked word's full code from the symbols in its context window.

A code is ``rank * SYMBOLS + symbol``. The context embeddings feed one hidden layer, from which a hierarchical
softmax predicts the symbol's group, the symbol within it (Goodman, "Classes for Fast Maximum Entropy Training", 2001),
and the rank's bit length. Each remaining bit of the rank has a sigmoid (Oda et al., "Neural Machine Translation via
Binary Code Prediction", 2017). The output size is therefore logarithmic in the vocabulary size, and covers every word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate, count, pairwise

import numpy as np

GROUPS = MEMBERS = 32
SYMBOLS = GROUPS * MEMBERS

# The first symbols each map to a single word, so they have no rank to predict.
OWN_SYMBOLS = SYMBOLS // 2

# The number of context words on each side, and the padding code used beyond either end of a text.
CONTEXT_RADIUS = 2
BOUNDARY_CODE = -1

_CONTEXT_OFFSETS = np.array(
    [offset for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if offset]
)
_EMBEDDING = 16
_HIDDEN = 32
_OWN_GROUPS = OWN_SYMBOLS // MEMBERS
_EMBEDDING_PAIRS = np.arange((SYMBOLS + 1) * _EMBEDDING // 2).reshape(SYMBOLS + 1, -1)

# The model learns most in the early steps, so the batch size starts small and grows by a few words per step.
_FIRST_BATCH = 32
_BATCH_GROWTH = 8
_LARGEST_BATCH = 4096

# Words per scatter-add into the embedding gradients, sized so that each chunk stays in the CPU cache.
_SCATTER_CHUNK_SIZE = 448


def _layer_shapes(rank_bits: int) -> dict[str, tuple[int, ...]]:
    return {
        "embeddings": (SYMBOLS + 1, _EMBEDDING),
        "hidden": (_HIDDEN, len(_CONTEXT_OFFSETS) * _EMBEDDING),
        "hidden_bias": (_HIDDEN, 1),
        "group": (GROUPS, _HIDDEN),
        "group_bias": (GROUPS, 1),
        "member": (GROUPS, MEMBERS, _HIDDEN),
        "member_bias": (GROUPS, MEMBERS, 1),
        # One row per bit length starting at 0, then one per bit after the leading one.
        "rank": (GROUPS - _OWN_GROUPS, 2 * rank_bits, _HIDDEN),
        "length_bias": (rank_bits + 1, SYMBOLS - OWN_SYMBOLS),
    }


@contextmanager
def _small_buffers() -> Iterator[None]:
    """Temporarily shrink NumPy's ufunc buffers, since NumPy copies batch rows that are shorter than the buffer."""
    previous_size = np.setbufsize(512)
    try:
        yield
    finally:
        np.setbufsize(previous_size)


def _slices(bounds: list[int]) -> list[slice]:
    return list(map(slice, bounds, bounds[1:]))


def _flat_target_indices(targets: np.ndarray) -> np.ndarray:
    return targets * np.int64(len(targets)) + np.arange(len(targets))


def _softmax_cross_entropy(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the negative log-softmax of each column at its target row. Overwrites ``logits``."""
    logits -= logits.max(axis=0)
    target_logits = logits.take(_flat_target_indices(targets))
    return np.log(np.exp(logits, out=logits).sum(axis=0)) - target_logits


def _softmax_gradient_inplace(logits: np.ndarray, targets: np.ndarray) -> None:
    """Overwrite ``logits`` with the gradient of ``_softmax_cross_entropy``."""
    logits -= logits.max(axis=0)
    logits *= 1 / np.exp(logits, out=logits).sum(axis=0)
    logits.reshape(-1)[_flat_target_indices(targets)] -= 1


def _unpack_rank_bits(
    ranks: np.ndarray, lengths: np.ndarray, num_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits after each rank's leading one as rows, most significant first, and a mask of the valid bits."""
    aligned = (ranks.astype(np.uint64) << (65 - lengths).astype(np.uint64)).astype(
        ">u8"
    )
    byte_planes = aligned.view(np.uint8).reshape(-1, 8).T.copy()
    bit_idx = np.arange(num_bits, dtype=np.uint8)
    return byte_planes[bit_idx // 8] & (128 >> bit_idx % 8)[:, None] > 0, bit_idx[
        :, None
    ] + 1 < lengths.astype(np.uint8)


def _logits_to_odds(logits: np.ndarray) -> np.ndarray:
    return np.exp(np.minimum(logits, 80, out=logits), out=logits)


def _binary_cross_entropy(
    logits: np.ndarray, bits: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return each column's sigmoid cross-entropy over the ``bits`` selected by ``mask``. Overwrites ``logits``."""
    target_logits = bits * logits
    return ((np.log(1 + _logits_to_odds(logits)) - target_logits) * mask).sum(axis=0)


def _binary_gradient_inplace(
    logits: np.ndarray, bits: np.ndarray, mask: np.ndarray
) -> None:
    """Overwrite ``logits`` with the gradient of ``_binary_cross_entropy``."""
    logits /= 1 + _logits_to_odds(logits)
    logits -= bits
    logits *= mask


def _grouped_matmul(
    weights: np.ndarray,
    inputs: np.ndarray,
    group_slices: list[slice],
    buffer: np.ndarray | None = None,
) -> np.ndarray:
    """Multiply each group's ``weights`` by its column slice of ``inputs``, reusing ``buffer`` for the result if given."""
    outputs = np.ndarray((weights.shape[1], inputs.shape[1]), inputs.dtype, buffer)
    for group_weights, group_slice in zip(weights, group_slices):
        np.matmul(group_weights, inputs[:, group_slice], outputs[:, group_slice])
    return outputs


def _grouped_weight_gradients(
    output_grads: np.ndarray, inputs: np.ndarray, group_slices: list[slice]
) -> np.ndarray:
    """Return the weight gradients of ``_grouped_matmul``, given the gradients of its outputs."""
    grads = np.empty((len(group_slices), len(output_grads), len(inputs)), inputs.dtype)
    inputs_t = inputs.T
    for group_grads, group_slice in zip(grads, group_slices):
        np.matmul(output_grads[:, group_slice], inputs_t[group_slice], group_grads)
    return grads


def _accumulate_embedding_gradients(
    grads: np.ndarray,
    contexts: np.ndarray,
    hidden_grad: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Backpropagate ``hidden_grad`` through ``weights`` and add the result to the context symbols' rows of ``grads``."""
    # Viewing the entries as complex numbers lets the scatter-add process two at a time.
    pairs = grads.ravel().view(np.result_type(grads, np.complex64))
    num_chunks = 1 + len(contexts) // _SCATTER_CHUNK_SIZE
    for chunk in _slices(
        [i * len(contexts) // num_chunks for i in range(num_chunks + 1)]
    ):
        input_grad = hidden_grad.T[chunk] @ weights
        np.add.at(
            pairs,
            _EMBEDDING_PAIRS.take(contexts[chunk], axis=0).ravel(),
            input_grad.ravel().view(pairs.dtype),
        )


def _with_bias(layers: dict[str, np.ndarray], name: str) -> np.ndarray:
    return np.concatenate([layers[name], layers[f"{name}_bias"]], axis=-1)


class _ForwardPass:
    """The logits at indices ``places`` of ``codes``, sorted by symbol. ``surprise`` and ``to_errors`` overwrite them.

    The last row of ``hidden_and_one`` is all ones, so a matrix product with it includes the bias.
    """

    def __init__(
        self,
        layers: dict[str, np.ndarray],
        codes: np.ndarray,
        symbols: np.ndarray,
        places: np.ndarray,
    ):
        self.places = places.take(symbols.take(places).argsort(kind="stable"))
        targets = symbols.take(self.places).astype(np.intp)
        self.groups = targets // MEMBERS
        self.members = targets & (MEMBERS - 1)
        bounds = self.groups.searchsorted(np.arange(GROUPS + 1)).tolist()
        self.columns = _slices(bounds)
        self.contexts = symbols.take(self.places + _CONTEXT_OFFSETS[:, None]).T.astype(
            np.intp, order="C"
        )
        self.inputs = (
            layers["embeddings"].take(self.contexts, axis=0).reshape(len(places), -1)
        )
        self.hidden_and_one = np.empty((_HIDDEN + 1, len(places)), self.inputs.dtype)
        self.hidden, self.hidden_and_one[-1] = self.hidden_and_one[:-1], 1
        np.matmul(layers["hidden"], self.inputs.T, out=self.hidden)
        self.hidden += layers["hidden_bias"]
        np.maximum(self.hidden, 0, out=self.hidden)
        self.group = _with_bias(layers, "group") @ self.hidden_and_one
        self.member = _grouped_matmul(
            _with_bias(layers, "member"), self.hidden_and_one, self.columns
        )

        self.first_ranked = bounds[_OWN_GROUPS]
        self.rank_columns = _slices(
            [end - self.first_ranked for end in bounds[_OWN_GROUPS:]]
        )
        self.shapes, self.rank_hidden = (
            targets[self.first_ranked :] - OWN_SYMBOLS,
            self.hidden[:, self.first_ranked :],
        )
        self.rank = _grouped_matmul(layers["rank"], self.rank_hidden, self.rank_columns)
        length_bias = layers["length_bias"]
        self.length, self.bit = (
            self.rank[: len(length_bias)],
            self.rank[len(length_bias) :],
        )
        self.length += length_bias.take(self.shapes, axis=1)
        ranks = codes.take(self.places[self.first_ranked :]) // SYMBOLS
        self.lengths = np.frexp(ranks)[1]
        self.bits = _unpack_rank_bits(ranks, self.lengths, len(self.bit))

    def surprise(self) -> np.ndarray:
        """Return the negative log-likelihood of each code."""
        loss = _softmax_cross_entropy(self.group, self.groups) + _softmax_cross_entropy(
            self.member, self.members
        )
        loss[self.first_ranked :] += _softmax_cross_entropy(self.length, self.lengths)
        loss[self.first_ranked :] += _binary_cross_entropy(self.bit, *self.bits)
        return loss

    def to_errors(self) -> None:
        """Overwrite the logits with the gradients of the loss."""
        for logits, targets in (
            (self.group, self.groups),
            (self.member, self.members),
            (self.length, self.lengths),
        ):
            _softmax_gradient_inplace(logits, targets)
        _binary_gradient_inplace(self.bit, *self.bits)


def _codes_to_symbols(codes: np.ndarray) -> np.ndarray:
    return np.where(codes == BOUNDARY_CODE, SYMBOLS, codes & (SYMBOLS - 1)).astype(
        np.uint16
    )


def _update_moving_average(
    average: np.ndarray, latest: np.ndarray, alpha: float
) -> None:
    """Update an exponential moving ``average`` in place. Overwrites ``latest``."""
    latest -= average
    latest *= alpha
    average += latest


class WindowNetwork:
    """A masked-word model whose ``layers`` are views of one ``parameters`` vector, so models can be averaged as vectors.

    Input codes form a single sequence, with texts separated and surrounded by ``CONTEXT_RADIUS`` boundary codes.
    """

    def __init__(self, rank_bits: int, parameters: np.ndarray | None = None):
        shapes = _layer_shapes(rank_bits)
        offsets = list(accumulate(map(math.prod, shapes.values()), initial=0))
        self.rank_bits = rank_bits
        self.parameters = (
            np.zeros(offsets[-1], np.float32) if parameters is None else parameters
        )
        views = (self.parameters[start:end] for start, end in pairwise(offsets))
        self.layers = {
            name: view.reshape(shape)
            for (name, shape), view in zip(shapes.items(), views)
        }

    @classmethod
    def untrained(cls, counts: np.ndarray, seed: int) -> WindowNetwork:
        """Initialize a network that ignores context and predicts the prior from ``counts`` by symbol and rank length."""
        network = cls(counts.shape[1] - 1)
        rng = np.random.default_rng(seed)
        counts = counts + 0.01
        layers = network.layers
        symbol_counts = counts.sum(axis=1).reshape(GROUPS, MEMBERS, 1)
        layers["embeddings"][:] = rng.normal(0, 0.3, layers["embeddings"].shape)
        layers["hidden"][:] = rng.normal(
            0, math.sqrt(2 / layers["hidden"].shape[1]), layers["hidden"].shape
        )
        layers["group_bias"][:] = np.log(
            symbol_counts.sum(axis=1) / symbol_counts.sum()
        )
        layers["member_bias"][:] = np.log(
            symbol_counts / symbol_counts.sum(axis=1, keepdims=True)
        )
        layers["length_bias"][:] = np.log(counts.T / counts.sum(axis=1))[
            :, OWN_SYMBOLS:
        ]
        return network

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Return the log-probability of each code given its context, or 0 for boundary codes."""
        symbols = _codes_to_symbols(codes)
        places = np.flatnonzero(codes != BOUNDARY_CODE)
        log_probs = np.zeros(len(codes), self.parameters.dtype)
        for start in range(0, len(places), _LARGEST_BATCH):
            with _small_buffers():
                fwd = _ForwardPass(
                    self.layers, codes, symbols, places[start : start + _LARGEST_BATCH]
                )
                log_probs[fwd.places] = -fwd.surprise()
        return log_probs

    def gradient(
        self, codes: np.ndarray, symbols: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over the indices in ``places``."""
        gradient = WindowNetwork(self.rank_bits, np.zeros_like(self.parameters))
        layers = self.layers
        grads = gradient.layers
        fwd = _ForwardPass(self.layers, codes, symbols, places)
        fwd.to_errors()

        member_grads = _grouped_weight_gradients(
            fwd.member, fwd.hidden_and_one, fwd.columns
        )
        for name, grad in (
            ("group", fwd.group @ fwd.hidden_and_one.T),
            ("member", member_grads),
        ):
            grads[name][:], grads[f"{name}_bias"][:] = grad[..., :-1], grad[..., -1:]
        grads["rank"][:] = _grouped_weight_gradients(
            fwd.rank, fwd.rank_hidden, fwd.rank_columns
        )
        starts = np.flatnonzero(np.diff(fwd.shapes, prepend=-1))
        grads["length_bias"][:, fwd.shapes[starts]] = np.add.reduceat(
            fwd.length, starts, axis=1
        )

        # Reuse arrays that are no longer needed as output buffers, since they are still in the CPU cache.
        hidden_grad = layers["group"].T @ fwd.group
        hidden_grad += _grouped_matmul(
            layers["member"].mT, fwd.member, fwd.columns, fwd.group
        )
        hidden_grad[:, fwd.first_ranked :] += _grouped_matmul(
            layers["rank"].mT, fwd.rank, fwd.rank_columns, fwd.group
        )
        hidden_grad *= fwd.hidden > 0
        grads["hidden"][:], grads["hidden_bias"][:, 0] = (
            hidden_grad @ fwd.inputs,
            hidden_grad.sum(axis=1),
        )
        _accumulate_embedding_gradients(
            grads["embeddings"], fwd.contexts, hidden_grad, layers["hidden"]
        )
        return gradient.parameters

    def train(
        self, codes: np.ndarray, learning_rate: float, rng: np.random.Generator
    ) -> int:
        """Train for one epoch with Adam, masking each word once, and return the number of words."""
        symbols = _codes_to_symbols(codes)
        remaining = rng.permutation(np.flatnonzero(codes != BOUNDARY_CODE))
        (first_moment, second_moment, buffer), num_words = np.zeros(
            (3, len(self.parameters)), self.parameters.dtype
        ), len(remaining)
        for step in count(1):
            if not len(remaining):
                return num_words
            batch_size = min(_FIRST_BATCH + _BATCH_GROWTH * step, _LARGEST_BATCH)
            places = remaining[:batch_size]
            remaining = remaining[batch_size:]
            with _small_buffers():
                gradient = self.gradient(codes, symbols, places)
            _update_moving_average(second_moment, np.square(gradient, out=buffer), 0.01)
            _update_moving_average(first_moment, gradient, 0.1)
            step_size = learning_rate * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            np.add(np.sqrt(second_moment, out=buffer), 0.01, out=buffer)
            self.parameters -= np.divide(
                np.multiply(first_moment, step_size, out=gradient), buffer, out=buffer
            )
