"""Pareto frontier routines that run inside a task: building per-position frontiers and merging one cost band.

A *frontier* holds the squads that are optimal for some budget, as *steps* sorted by cost. Squads are ranked by higher
value, then lower cost, then the lexicographically smaller sorted list of ids. With ``places`` above 1, a frontier also
keeps the squads that may rank second, and so on.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_LEAST = np.iinfo(np.int64).min
_GREATEST = np.iinfo(np.int64).max
_UNIONS_AT_ONCE = 250_000


class Frontier(NamedTuple):
    """Parallel arrays with one row per squad. ``extras`` are additive measures that do not affect ranking."""

    cost: np.ndarray
    value: np.ndarray
    ids: np.ndarray
    extras: np.ndarray


def _find_non_dominated(
    cost: np.ndarray,
    value: np.ndarray,
    places: int,
    tie_breakers: Sequence[np.ndarray] = (),
) -> np.ndarray:
    """Return the indices of the entries in the first ``places`` Pareto layers, sorted by cost."""
    order = np.lexsort([*tie_breakers[::-1], -value, cost])
    value = np.concatenate([[_LEAST], value[order]])
    for _ in range(places):
        value[1:][value[1:] > np.maximum.accumulate(value)[:-1]] = _LEAST
    return order[value[1:] == _LEAST]


def _encode_group_order(group: np.ndarray, amount: np.ndarray) -> np.ndarray:
    """Encode ``(group, amount)`` pairs as non-negative integers with the same sort order."""
    if (int(np.ptp(amount)) + 1) * (int(group.max()) + 1) > _GREATEST:
        amount = np.unique(amount, return_inverse=True)[1]
    return group * (np.ptp(amount) + 1) + (amount - amount.min())


def _find_non_dominated_by_group(
    group: np.ndarray, cost: np.ndarray, value: np.ndarray, places: int
) -> np.ndarray:
    """Like ``_find_non_dominated``, but per group. Ties go to the earlier entry, and presorted runs are only merged."""
    if not len(group):
        return group
    cost_key = _encode_group_order(group, cost)
    value_key = _encode_group_order(group, value)
    keep_mask = np.zeros(len(group), bool)
    order = cost_key.argsort(kind="stable")
    for _ in range(places):
        remaining = order[~keep_mask[order]]
        new_maxima = remaining[
            np.diff(np.maximum.accumulate(value_key[remaining]), prepend=-1) > 0
        ]
        keep_mask[new_maxima[np.diff(cost_key[new_maxima], append=-1) != 0]] = True
    return order[keep_mask[order]]


def compute_line_frontiers(
    line: np.ndarray,
    cost: np.ndarray,
    value: np.ndarray,
    max_sizes: np.ndarray,
    places: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each line's frontiers for squad sizes from 0 to ``max_sizes``. Athletes must be sorted by line and id.

    Returns each step's line, and its members as a row of ascending indices padded with -1. One pass over the athletes
    covers all sizes (Nemhauser and Ullmann, "Discrete Dynamic Programming and Capital Allocation", 1969), vectorized
    across lines. Athletes are added in descending id order, so the most recently added one wins every tie.
    """
    athletes = np.sort(
        _find_non_dominated_by_group(line, cost, value, max_sizes.max() + places - 1)
    )
    counts = np.bincount(line[athletes], minlength=len(max_sizes))
    offsets = counts.cumsum() - counts
    width = np.minimum(max_sizes, counts).max(initial=1)

    # Each squad is a column of (frontier id, cost, value). The frontier id encodes the line and the squad size.
    increments = np.stack([np.ones_like(cost), cost, value])
    squads = np.zeros((3, len(max_sizes)), np.int64)
    squads[0], members = np.arange(len(max_sizes)) * (width + 1), np.full(
        (len(max_sizes), width), -1, np.int32
    )
    frontier_line, squad_size = np.divmod(
        np.arange(len(max_sizes) * (width + 1)), width + 1
    )
    candidate_counts = np.where(
        squad_size < max_sizes[frontier_line], counts[frontier_line], 0
    )
    for candidate_idx in reversed(range(candidate_counts.max())):
        (extendable,) = np.nonzero(candidate_counts[squads[0]] > candidate_idx)
        new_members = athletes[
            offsets[frontier_line[squads[0, extendable]]] + candidate_idx
        ]
        squads = np.hstack(
            [
                squads.take(extendable, axis=1) + increments.take(new_members, axis=1),
                squads,
            ]
        )
        members = np.vstack(
            [
                np.column_stack(
                    [new_members, members.take(extendable, axis=0)[:, :-1]]
                ),
                members,
            ]
        )
        non_dominated = _find_non_dominated_by_group(*squads, places)
        squads = squads.take(non_dominated, axis=1)
        members = members.take(non_dominated, axis=0)
    return frontier_line[squads[0]], members


def merged(
    left: Frontier, right: Frontier, low: int, high: int, places: int
) -> Frontier:
    """Return the frontier of pairwise unions of ``left`` and ``right`` squads, for budgets from ``low`` to ``high``.

    The candidates for each left step are a contiguous slice of ``right``: cheap enough to fit ``high``, and valuable
    enough to match what is already achievable at ``low``. For a single budget, this prunes almost every pair.
    """
    running_max = np.maximum.accumulate(right.value)
    num_affordable = right.cost.searchsorted(low - left.cost, "right")
    values_at_low = np.sort(
        left.value[num_affordable > 0]
        + running_max[num_affordable[num_affordable > 0] - 1]
    )
    starts = (
        running_max.searchsorted(values_at_low[-places] - left.value)
        if len(values_at_low) >= places
        else 0 * num_affordable
    )
    pair_counts = np.maximum(
        right.cost.searchsorted(high - left.cost, "right") - starts, 0
    )
    offsets = pair_counts.cumsum() - pair_counts
    pairs = [np.zeros((2, 0), int)]
    for batch in np.unique(offsets[pair_counts > 0] // _UNIONS_AT_ONCE):
        (batch_rows,) = np.nonzero(offsets // _UNIONS_AT_ONCE == batch)
        i = batch_rows.repeat(pair_counts[batch_rows])
        pairs += _find_non_dominated_pairs(
            left,
            right,
            i,
            (starts - offsets)[i] + offsets[batch_rows[0]] + np.arange(len(i)),
            places,
        )
    i, j = np.hstack(pairs)
    cost = left.cost[i] + right.cost[j]
    value = left.value[i] + right.value[j]
    ids = _merge_member_ids(left, right, i, j)
    rows = _find_non_dominated(cost, value, places, ids.T if len(pairs) > 2 else ())
    return Frontier(
        cost[rows], value[rows], ids[rows], left.extras[i[rows]] + right.extras[j[rows]]
    )


def _merge_member_ids(
    left: Frontier, right: Frontier, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    return np.sort(np.hstack([left.ids[i], right.ids[j]]))


def _find_non_dominated_pairs(
    left: Frontier, right: Frontier, i: np.ndarray, j: np.ndarray, places: int
) -> list[np.ndarray]:
    """Like ``_find_non_dominated`` for unions of ``left[i]`` and ``right[j]``, bucketing by cost instead of sorting."""
    cost = left.cost[i] + right.cost[j]
    loss = -left.value[i] - right.value[j]
    bucket = (
        cost - cost.min()
        if np.ptp(cost) < 16 * len(cost)
        else np.unique(cost, return_inverse=True)[1]
    )
    num_buckets, layers = bucket.max() + 1, []

    def min_per_bucket(rows: np.ndarray | slice, values: np.ndarray) -> np.ndarray:
        minima = np.full(num_buckets, _GREATEST)
        np.minimum.at(minima, bucket[rows], values)
        return minima

    for _ in range(places):
        min_loss = min_per_bucket(slice(None), loss)
        min_loss[
            min_loss >= np.minimum.accumulate(np.append(_GREATEST, min_loss[:-1]))
        ] = _LEAST
        (rows,) = np.nonzero(loss == min_loss[bucket])
        if len(rows) > (num_steps := np.count_nonzero(min_loss > _LEAST)):
            left_min_id, right_min_id = (
                side.ids.min(axis=1, initial=_GREATEST) for side in (left, right)
            )
            min_id = np.minimum(left_min_id[i[rows]], right_min_id[j[rows]])
            rows = rows[min_id == min_per_bucket(rows, min_id)[bucket[rows]]]
            ids = _merge_member_ids(left, right, i[rows], j[rows])
            while len(rows) > num_steps:
                is_min = ids[:, 0] == min_per_bucket(rows, ids[:, 0])[bucket[rows]]
                rows, ids = rows[is_min], ids[is_min, 1:]
        layers.append(np.stack([i[rows], j[rows]]))
        loss[rows] = _GREATEST
    return layers
