"""Arithmetic on bit-sliced numbers (Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", 2001).

A *bitmap* has one bit per row, in 64-bit words along the last axis of an array. A bit-sliced number has a bitmap for
each of its binary digits along the first axis, least significant first. Axes in between hold independent numbers.
"""

from __future__ import annotations

import numpy as np

WORD = np.dtype("<u8")

_LONGEST_RUN = 8
_TABLE_BYTES = 48 * 2**20


def bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of ``flags``."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(WORD)


def sliced(values: np.ndarray) -> np.ndarray:
    """Numbers that aren't negative, with the rows along the last axis, in as many slices as the greatest needs."""
    return np.stack(
        [
            bitmaps(values >> digit & 1)
            for digit in range(int(values.max(initial=1)).bit_length())
        ]
    )


def add(first: np.ndarray, second: np.ndarray, total: np.ndarray) -> None:
    """Add all rows at once with a ripple of carries. ``total`` gets one slice more than the longer, and may be it."""
    longer, shorter = (first, second) if len(first) >= len(second) else (second, first)
    carry, (either, both) = total[len(longer)], np.empty((2, *total.shape[1:]), WORD)
    np.bitwise_and(longer[0], shorter[0], out=carry)
    np.bitwise_xor(longer[0], shorter[0], out=total[0])
    for ours, theirs, digit in zip(longer[1:], shorter[1:], total[1:]):
        np.bitwise_xor(ours, theirs, out=either)
        np.bitwise_and(ours, theirs, out=both)
        np.bitwise_xor(either, carry, out=digit)
        carry &= either
        carry |= both
    for ours, digit in zip(longer[len(shorter) :], total[len(shorter) :]):
        np.bitwise_xor(ours, carry, out=digit)
        carry &= ~digit


def _trimmed(numbers: np.ndarray) -> np.ndarray:
    while len(numbers) > 1 and not numbers[-1].any():
        numbers = numbers[:-1]
    return numbers


class SubsetSums:
    """The sums of all subsets of each ``run`` consecutive attributes, which lie along the second axis.

    A weighted sum adds up, for each binary digit, the attributes whose weight has it set. With this table that is one
    term per run, and all queries share the additions within the runs (Peled and Liu, "A New Hardware Realization of
    Digital Filters", 1974).
    """

    def __init__(self, attributes: np.ndarray, run: int):
        slices, width, words = attributes.shape
        members = np.pad(attributes, [(0, 0), (0, -width % run), (0, 0)]).reshape(
            slices, -1, run, words
        )
        table = np.zeros(
            (slices + (run - 1).bit_length() + 1, 2**run, members.shape[1], words), WORD
        )
        for member in range(run):
            without = table[:, : 2**member]
            including = table[:, 2**member : 2 ** (member + 1)]
            add(
                without[: slices + member.bit_length()],
                members[:, None, :, member].copy(),
                including,
            )
        table = _trimmed(table)
        self.run = run
        self.runs = members.shape[1]
        self.table = table.reshape(len(table), -1, words)

    @classmethod
    def for_queries(cls, attributes: np.ndarray, queries: int) -> SubsetSums:
        """With runs as long as pays for that many ``queries`` and fits ``_TABLE_BYTES``, which changes no sum."""
        fitting = (
            run
            for run in range(1, _LONGEST_RUN + 1)
            if 2 * attributes.nbytes * 2**run <= run * _TABLE_BYTES
        )
        return cls(
            attributes,
            min(
                max(fitting, default=1),
                attributes.shape[1],
                (queries // 2 + 1).bit_length(),
            ),
        )

    def weighted(self, weights: np.ndarray) -> tuple[np.ndarray, int]:
        """For each row of ``weights`` the weighted sum of the attributes plus a bias, and that bias.

        Weights are read in two's complement, whose top digit counts against the sum. Adding that part with all digits
        flipped subtracts it but for the bias, which keeps every sum from being negative and their order as it is.
        """
        padded = np.pad(weights, [(0, 0), (0, self.runs * self.run - weights.shape[1])])
        by_run = padded.reshape(-1, self.runs, self.run)
        top = int(np.maximum(padded, ~padded).max()).bit_length()
        slices = len(self.table) + (self.runs - 1).bit_length()
        total = np.zeros((top + slices + 1, len(weights), self.table.shape[-1]), WORD)
        for digit in range(top + 1):
            subsets = (by_run >> digit & 1) @ (1 << np.arange(self.run))
            part = self._sum((subsets * self.runs + np.arange(self.runs)).T)
            add(
                total[digit : digit + slices],
                ~part if digit == top else part,
                total[digit:],
            )
        return total, (2**slices - 1) << top

    def _sum(self, entries: np.ndarray) -> np.ndarray:
        """The sum of the table's ``entries`` in each column. Halving keeps only a few partial sums in the cache."""
        if len(entries) == 1:
            return self.table.take(entries[0], axis=1)
        first = self._sum(entries[::2])
        second = self._sum(entries[1::2])
        total = np.empty((len(first) + 1, *first.shape[1:]), WORD)
        add(first, second, total)
        return total


def greatest(
    numbers: np.ndarray, eligible: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each number along the second axis, its ``count`` greatest ``eligible`` rows: the number, row and value.

    From the most significant slice downward, the rows still tied are split by that digit. Those with it set are in if
    there is room for all of them, and otherwise are the only ones still tied. The rows that are tied at the end have
    exactly the boundary value, and the first of them take the places that are left. Values are taken modulo 2**64.
    """
    certain, tied = np.zeros_like(eligible), eligible
    for digit in numbers[::-1]:
        ahead = certain | (tied & digit)
        fit = np.bitwise_count(ahead).sum(axis=1, keepdims=True) <= count
        certain = np.where(fit, ahead, certain)
        tied = tied & np.where(fit, ~digit, digit)
    places_left = count - np.bitwise_count(certain).sum(axis=1, dtype=np.int64)
    found = _first_rows(certain, np.full(len(certain), count)), _first_rows(
        tied, places_left
    )
    which, rows = map(np.concatenate, zip(*found))
    digits = numbers[:64, which, rows // 64] >> (rows % 64).astype(WORD) & 1
    return which, rows, (1 << np.arange(len(digits), dtype=WORD)) @ digits


def _first_rows(maps: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bitmap and row of the first ``counts`` set bits of each bitmap. Only words that hold them are unpacked."""
    in_word = np.bitwise_count(maps).astype(np.int64)
    room = counts[:, None] - (in_word.cumsum(axis=1) - in_word)
    which, words = np.nonzero((in_word > 0) & (room > 0))
    flags = np.unpackbits(maps[which, words].view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
    hits, bits = np.nonzero(flags)
    wanted = (
        np.arange(len(hits)) - np.searchsorted(hits, hits) < room[which, words][hits]
    )
    return which[hits][wanted], (words[hits] * 64 + bits)[wanted]
