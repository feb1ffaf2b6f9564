"""Pareto frontiers of squads as DataFrames: per pool and formation, one row per squad that is optimal for some budget.

Each row, or *step*, has a ``cost``, a ``value``, ascending ``starter_ids``, the sums of any extra offer columns, and
``bench_slots``, a bitmask of the positions that have an athlete cheaper than all their starters. A frontier has at most
one step per cost, regardless of the pool size or how strongly value correlates with price.

1. Compute each position's frontiers for all player counts from its shortlist, or *line*.
2. Merge those into the two *halves* of a squad, defence and attack, which are shared between formations.
3. Merge the halves into each formation's frontier.

A merge partitions one of its sides into cost bands that run in separate tasks. A running maximum ordered by cost then
drops steps dominated by another band. Each frontier is therefore computed once, and expensive ones are parallelised.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from dugout.functions.numbers import UNLIMITED_BUDGET
from dugout.functions.positions import counts_array
from dugout.operators import pareto
from dugout.operators.pareto import Frontier
from dugout.operators.relational import aggregate, join_summary, union_by_name
from dugout.operators.shortlist import build_requested_shortlists
from dugout.operators.vectors import as_matrix
from dugout.rules import POSITIONS
from dugout.session import compute_partitions

# SQL for an unbounded budget range, which keeps the entire frontier.
ANY_BUDGET = ("-1L AS low", f"{UNLIMITED_BUDGET}L AS high")
BEST_FIRST = "value DESC, cost, starter_ids"

# Attack and defence slots. The first of each usually has the largest frontier, so it is the one split into cost bands.
_HALF_SLOTS = ((3, 4), (1, 2, 0))
_STEPS_PER_BAND = 1024
_OFFERS_AT_ONCE = 1024

_PLACE_VALUES = [100**exponent for exponent in reversed(range(len(POSITIONS)))]
_LINE_COLUMNS = ("slot", "depth", "athlete_id", "cost", "value")


def encode_shape(quotas: str) -> str:
    """Return SQL that encodes player counts as an integer with two digits per position, e.g. 102020303 for 4-3-3."""
    return " + ".join(
        f"{quotas}[{slot}] * {multiplier}L"
        for slot, multiplier in enumerate(_PLACE_VALUES)
    )


def _decode_quota(slot: int) -> str:
    return f"int(shape DIV {_PLACE_VALUES[slot]} % 100)"


def _half_shape(slots: Sequence[int]) -> str:
    return " + ".join(
        f"{_decode_quota(slot)} * {_PLACE_VALUES[slot]}L" for slot in slots
    )


def _frontiers_to_batch(
    key_batch: pa.RecordBatch, frontiers: Sequence[Frontier], schema: pa.Schema
) -> pa.RecordBatch:
    """Flatten ``frontiers`` into one row per step. ``key_batch`` holds one row of keys per frontier."""
    counts = [len(frontier.cost) for frontier in frontiers]
    cost, value, ids, extras = (
        np.concatenate([part.ravel() for part in parts]) for parts in zip(*frontiers)
    )
    offsets = np.repeat(
        [0, *(frontier.ids.shape[1] for frontier in frontiers)], [1, *counts]
    ).cumsum()
    step_arrays = (
        cost,
        value,
        pa.ListArray.from_arrays(offsets, ids),
        *extras.reshape(-1, frontiers[0].extras.shape[1]).T,
    )
    return pa.record_batch(
        [
            *key_batch.take(np.arange(len(frontiers)).repeat(counts)).columns,
            *step_arrays,
        ],
        schema,
    )


def _line_frontiers(
    rows: pa.RecordBatch,
    bounds: list[int],
    keys: Sequence[str],
    extra_cols: Sequence[str],
    places: int,
) -> list:
    """Compute the frontier steps of each line delimited by ``bounds`` and return them as column arrays."""
    starts = np.array(bounds[:-1])
    line_ids = np.arange(len(bounds) - 1).repeat(np.diff(bounds))
    columns = (
        rows[name][: len(line_ids)].fill_null(0).to_numpy()
        for name in ("athlete_id", "cost", "value", *extra_cols)
    )
    ids, cost, value, *extras = columns
    step_lines, members = pareto.compute_line_frontiers(
        line_ids, cost, value, rows["depth"].to_numpy()[starts], places
    )
    step_lines = step_lines[members[:, 0] >= 0]
    members = members[members[:, 0] >= 0]
    starters = members[members >= 0]
    sizes = (members >= 0).sum(axis=1)
    offsets = np.append(0, sizes.cumsum())

    def reduce_by_step(values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        return ufunc.reduceat(values[starters], offsets[:-1])

    has_reserve = (
        reduce_by_step(cost, np.minimum) > np.minimum.reduceat(cost, starts)[step_lines]
    )
    bench_slots = has_reserve << rows["slot"].to_numpy()[starts[step_lines]]
    step_arrays = (
        reduce_by_step(cost),
        reduce_by_step(value),
        pa.ListArray.from_arrays(offsets, ids[starters]),
        bench_slots,
    )
    return [
        *rows.select(keys).take(starts[step_lines]).columns,
        sizes,
        *step_arrays,
        *(reduce_by_step(1.0 * extra) for extra in extras),
    ]


def _line_steps(lines: DataFrame, pool: Sequence[str], places: int = 1) -> DataFrame:
    """Compute steps per pool and ``slot`` for each ``size`` from 1 to the line's depth. Null extras count as 0."""
    keys = [*pool, "slot"]
    extra_cols = [name for name in lines.columns if name not in (*pool, *_LINE_COLUMNS)]
    step_exprs = (
        "0 AS size",
        "0L AS cost",
        "0L AS value",
        "array(0L) AS starter_ids",
        "0 AS bench_slots",
    )
    schema = lines.selectExpr(
        *keys, *step_exprs, *(f"0D AS {name}" for name in extra_cols)
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def compute_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _OFFERS_AT_ONCE)
            for batch in batches
            for offset in range(0, len(batch), _OFFERS_AT_ONCE)
        )
        for rows, bounds in _rebatch_by_group(chunks, keys):
            if len(bounds) > 1:
                yield pa.record_batch(
                    _line_frontiers(rows, bounds, keys, extra_cols, places),
                    arrow_schema,
                )

    partitioned = lines.where("athlete_id IS NOT NULL").repartition(
        compute_partitions(lines.sparkSession), *keys
    )
    return partitioned.sortWithinPartitions(*keys, "athlete_id").mapInArrow(
        compute_steps, schema
    )


def filter_pareto_optimal(
    steps: DataFrame, keys: Sequence[str], grain: int = 1
) -> DataFrame:
    """Per key, keep steps whose value exceeds all earlier ones in cost order, rounding values down to ``grain``."""
    rounded_value = f"value - pmod(value, {grain})"
    window = f"PARTITION BY {', '.join(keys)} ORDER BY cost, value DESC, starter_ids"
    running_max = f"max({rounded_value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before"
    return (
        steps.selectExpr("*", running_max)
        .where(f"({rounded_value} > best_before) IS NOT FALSE")
        .drop("best_before")
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch rows sorted by non-null ``keys``, yielding each batch with the boundaries of its complete groups.

    For small groups, the per-group overhead of Spark's grouped map functions exceeds the cost of the merge itself.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_changes = (pc.not_equal(rows[key][1:], rows[key][:-1]) for key in keys)
        bounds = [0, *(np.flatnonzero(reduce(pc.or_, key_changes)) + 1).tolist()]
        yield rows, bounds
        pending = [rows.slice(bounds[-1])]
    yield from ((rows, [0, len(rows)]) for rows in pending)


def _merge_frontiers(
    sides: DataFrame,
    keys: Sequence[str],
    step: Sequence[str],
    places: int = 1,
    grain: int = 1,
) -> DataFrame:
    """Per key, combine one step from each side, keeping the candidates for budgets from ``low`` to ``high``.

    Each cost band of ``side`` 0 is a separate group, and the other sides are replicated to every band. The result is a
    frontier within each band only; apply ``filter_pareto_optimal`` to get a single frontier across bands.
    """
    schema = sides.select(*keys, *step).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _rebatch_by_group(batches, [*keys, "band"]):
            side, num_sides, low, high = (
                rows[name].to_numpy() for name in ("side", "sides", "low", "high")
            )
            cost, value, *extras = (
                rows[name].to_numpy() for name in step if name != "starter_ids"
            )
            ids, extras, frontiers = rows["starter_ids"], np.column_stack(extras), {}
            for start, end in pairwise(bounds):
                spans = [
                    slice(*span)
                    for span in pairwise(
                        start
                        + side[start:end].searchsorted(range(num_sides[start] + 1))
                    )
                ]
                if all(span.start < span.stop for span in spans):
                    side_frontiers = (
                        Frontier(
                            cost[span], value[span], as_matrix(ids[span]), extras[span]
                        )
                        for span in spans
                    )
                    merge = partial(
                        pareto.merged, low=low[start], high=high[start], places=places
                    )
                    frontiers[start] = reduce(merge, side_frontiers)
            if frontiers:
                yield _frontiers_to_batch(
                    rows.select(keys).take(list(frontiers)),
                    list(frontiers.values()),
                    arrow_schema,
                )

    affordable = sides.where("cost <= high").repartition(*keys)
    pruned = (
        filter_pareto_optimal(affordable, [*keys, "side"], grain)
        if places == 1
        else affordable
    )
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY side, cost ROWS UNBOUNDED PRECEDING)"
    with_last_band = pruned.selectExpr(
        "*", f"(count_if(side = 0) {window} - 1) DIV {_STEPS_PER_BAND} AS last_band"
    )
    band_expr = "explode(sequence(IF(side = 0, last_band, 0), last_band)) AS band"
    banded = with_last_band.selectExpr(
        *keys, *step, "side", "sides", "low", "high", band_expr
    )
    partitioned = banded.repartition(
        compute_partitions(sides.sparkSession), *keys, "band"
    )
    return partitioned.sortWithinPartitions(*keys, "band", "side", "cost").mapInArrow(
        merge_bands, schema
    )


def _merge_side_expr(parts: Sequence[str], index: int) -> str:
    """Return SQL for a part's ``side`` index and the number of ``sides``. Parts equal to 0 are empty and not counted."""
    nonempty_flags = ["0", *(f"int({part} > 0)" for part in parts)]
    return f"{' + '.join(nonempty_flags[: index + 1])} AS side, {' + '.join(nonempty_flags)} AS sides"


def _line_places() -> str:
    """Return SQL for an array with each slot's required ``size``, ``half`` and merge side for a ``shape``."""
    slot_structs = {
        slot: f"struct({_decode_quota(slot)} AS size, {_half_shape(slots)} AS half, {_merge_side_expr([*map(_decode_quota, slots)], index)})"
        for slots in _HALF_SLOTS
        for index, slot in enumerate(slots)
    }
    return f"array({', '.join(slot_structs[slot] for slot in sorted(slot_structs))})"


def _half_places() -> str:
    """Return SQL for an array with each ``half`` of a ``shape`` and its side in the squad merge."""
    halves = [*map(_half_shape, _HALF_SLOTS)]
    return f"array({', '.join(f'struct({half} AS half, {_merge_side_expr(halves, index)})' for index, half in enumerate(halves))})"


def aggregate_demand(asked: DataFrame, pool: Sequence[str]) -> DataFrame:
    """Aggregate valid requests into a minimum (``low``) and maximum (``high``) budget per pool and ``shape``."""
    valid_requests = asked.where("quotas IS NOT NULL").selectExpr(
        *pool, f"{encode_shape('quotas')} AS shape", "budget"
    )
    return aggregate(
        valid_requests, [*pool, "shape"], "min(budget) AS low", "max(budget) AS high"
    )


def build_requested_frontiers(
    pool_offers: DataFrame, wanted: DataFrame, pool: Sequence[str], slack: int = 0
) -> DataFrame:
    """Build steps for each ``aggregate_demand`` row in ``wanted``. The result is not Pareto-filtered across bands.

    A positive ``slack`` prunes merge inputs to one step per value bucket, so the best step for a budget may be up to
    ``slack`` below the optimum in total. The cheapest step is always kept, so feasible budgets remain feasible.
    """
    grain = slack // (len(POSITIONS) + len(_HALF_SLOTS)) + 1
    max_quotas = ", ".join(
        f"max({_decode_quota(slot)})" for slot in range(len(POSITIONS))
    )
    lines = build_requested_shortlists(
        pool_offers, aggregate(wanted, pool, f"array({max_quotas}) AS depths"), pool
    )
    line_steps = _line_steps(lines, pool)
    step_cols = line_steps.columns[len(pool) + 2 :]

    half_mapping = wanted.selectExpr(
        *pool, f"posexplode({_line_places()}) AS (slot, place)"
    ).where("place.size > 0")
    half_inputs = join_summary(
        line_steps,
        half_mapping.select(*pool, "slot", "place.*").distinct(),
        [*pool, "slot", "size"],
    )
    halves = _merge_frontiers(
        half_inputs.selectExpr("*", *ANY_BUDGET),
        [*pool, "half"],
        step_cols,
        grain=grain,
    )
    squad_inputs = halves.join(
        wanted.selectExpr("*", f"inline({_half_places()})"), [*pool, "half"]
    )
    return _merge_frontiers(
        squad_inputs,
        [name for name in wanted.columns if name not in ("low", "high")],
        step_cols,
        grain=grain,
    )


def build_completion_frontiers(
    lines: DataFrame, wanted: DataFrame, pool: Sequence[str]
) -> DataFrame:
    """Like ``build_requested_frontiers``, but complete partial squads, excluding the ids ``taken`` in each slot.

    ``without`` identifies those ids in ``wanted`` and in the result. ``lines`` must be deep enough for full squads. A
    position or half frontier depends only on its own exclusions, so requests with the same exclusions there share it.
    """
    half_exclusions = [
        f"string(array({', '.join(f'taken[{slot}]' for slot in slots)}))"
        for slots in _HALF_SLOTS
    ]
    open_slots = wanted.selectExpr(
        "*", f"posexplode({_line_places()}) AS (slot, place)"
    ).where("place.size > 0")
    half_exclusion_expr = (
        f"IF(slot IN {_HALF_SLOTS[0]}, {', '.join(half_exclusions)}) AS half_without"
    )
    line_exclusion_exprs = "taken[slot] AS gone", "string(taken[slot]) AS line_without"
    half_mapping = open_slots.selectExpr(
        *pool, "slot", "place.*", half_exclusion_expr, *line_exclusion_exprs
    ).distinct()

    line_keys = [*pool, "line_without"]
    half_keys = [*pool, "half_without", "half"]
    required_depths = aggregate(
        half_mapping, [*line_keys, "slot", "gone"], "max(size) AS depth"
    )
    available = join_summary(
        lines.drop("depth"), required_depths, [*pool, "slot"]
    ).where("NOT array_contains(gone, athlete_id)")
    line_steps = _line_steps(available.drop("gone"), line_keys)
    step_cols = line_steps.columns[len(line_keys) + 2 :]
    half_inputs = join_summary(
        line_steps, half_mapping.drop("gone"), [*line_keys, "slot", "size"]
    )
    halves = _merge_frontiers(
        half_inputs.selectExpr("*", *ANY_BUDGET), half_keys, step_cols
    )

    squad_mapping = wanted.selectExpr(
        "*", f"posexplode({_half_places()}) AS (number, place)"
    ).selectExpr(
        *pool,
        "without",
        "shape",
        "low",
        "high",
        "place.*",
        f"array({', '.join(half_exclusions)})[number] AS half_without",
    )
    return _merge_frontiers(
        halves.join(squad_mapping, half_keys), [*pool, "without", "shape"], step_cols
    )


def _shape_column(quotas: Sequence[int]) -> str:
    return f"{encode_shape(counts_array(quotas))} AS shape"


def position_frontiers(
    lines: DataFrame, pool: Sequence[str], quotas: Sequence[int], places: int = 1
) -> DataFrame:
    """Build the steps per pool and ``slot`` for the player count that one formation requires in that slot."""
    return (
        _line_steps(lines, pool, places)
        .where(f"size = {counts_array(quotas)}[slot] AND size > 0")
        .drop("size")
    )


def build_half_frontiers(
    positions: DataFrame, pool: Sequence[str], quotas: Sequence[int], places: int = 1
) -> DataFrame:
    """Merge one formation's ``position_frontiers`` into steps per pool and ``half``."""
    step_cols = positions.drop(*pool, "slot").columns
    half_inputs = positions.selectExpr(
        "*", _shape_column(quotas), f"{_line_places()}[slot] AS place"
    )
    return _merge_frontiers(
        half_inputs.selectExpr(*pool, *step_cols, "place.*", *ANY_BUDGET),
        [*pool, "half"],
        step_cols,
        places,
    )


def build_squad_frontiers(
    halves: DataFrame,
    pool: Sequence[str],
    quotas: Sequence[int],
    budgets: Sequence[str] = ANY_BUDGET,
    places: int = 1,
) -> DataFrame:
    """Merge one formation's half frontiers into steps per pool. The result is not Pareto-filtered across bands."""
    step_cols = halves.drop(*pool, "half").columns
    squad_inputs = halves.selectExpr(
        "*",
        _shape_column(quotas),
        f"filter({_half_places()}, place -> place.half = half)[0] AS place",
    )
    return _merge_frontiers(
        squad_inputs.selectExpr(*pool, *step_cols, "place.*", *budgets),
        pool,
        step_cols,
        places,
    )


def build_formation_frontiers(
    lines: DataFrame,
    pool: Sequence[str],
    quotas: Sequence[int],
    budgets: Sequence[str] = ANY_BUDGET,
    places: int = 1,
) -> DataFrame:
    """Build one formation's squad frontiers directly from each pool's shortlisted ``lines``."""
    halves = build_half_frontiers(
        position_frontiers(lines, pool, quotas, places), pool, quotas, places
    )
    return build_squad_frontiers(halves, pool, quotas, budgets, places)


def build_leave_one_out_halves(
    reduced_lines: DataFrame,
    positions: DataFrame,
    halves: DataFrame,
    pool: Sequence[str],
    quotas: Sequence[int],
) -> DataFrame:
    """Build half frontiers per pool and ``absent`` athlete, given their line without them in ``reduced_lines``.

    Only that position and its half are recomputed. The rest reuses the full pool's ``positions`` and ``halves``.
    """
    absence_keys = [*pool, "absent"]
    with_half_exprs = (
        "*",
        _shape_column(quotas),
        f"get({_line_places()}, slot).half AS half",
    )
    changed_slots = (
        reduced_lines.selectExpr(*with_half_exprs)
        .selectExpr(*absence_keys, "half", "slot AS changed")
        .distinct()
    )
    same_half = positions.selectExpr(*with_half_exprs).join(
        changed_slots, [*pool, "half"]
    )
    unchanged_positions = same_half.where("slot != changed").select(
        "absent", *positions.columns
    )
    rebuilt_halves = build_half_frontiers(
        union_by_name(
            [
                position_frontiers(reduced_lines, absence_keys, quotas),
                unchanged_positions,
            ]
        ),
        absence_keys,
        quotas,
    )
    unchanged_halves = halves.join(
        changed_slots.selectExpr(*absence_keys, "half AS changed"), list(pool)
    ).where("half != changed")
    return union_by_name([rebuilt_halves, unchanged_halves.drop("changed")])


def as_of(asked: DataFrame, steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """As-of join each request to its key's best step within ``budget``, with nulls if no step is affordable.

    Sorting budgets together with steps and taking the running best avoids comparing each budget with every step.
    Budgets should be deduplicated per key, which keeps the window small regardless of the number of requests.
    """
    extra_cols = [
        name
        for name in steps.columns
        if name not in (*keys, "cost", "value", "starter_ids")
    ]
    step_struct = f"struct({', '.join(['-value AS loss', 'cost', 'starter_ids', *extra_cols])}) AS step"
    combined = union_by_name(
        [steps.selectExpr(*keys, "cost AS budget", step_struct), asked]
    )
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY budget, step IS NULL ROWS UNBOUNDED PRECEDING)"
    with_best = combined.selectExpr("*", f"min(step) {window} AS best").where(
        "step IS NULL"
    )
    best_cols = (f"best.{name}" for name in ("cost", "starter_ids", *extra_cols))
    return with_best.selectExpr(*asked.columns, "-best.loss AS value", *best_cols)
