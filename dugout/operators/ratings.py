"""Attack and defensive weakness ratings: a distributed ridge fit of ``excess = attack[club] + weakness[opponent]``.

Clubs mostly play within their league, so each league is solved as one block inside a task. A league too large for one
task is split into several blocks. Blocks that share an opponent are re-solved with each other's latest attack ratings
until convergence, which is guaranteed because the penalty makes the system diagonally dominant.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod

from dugout.operators.relational import aggregate, join_summary, union_by_name
from dugout.session import compute_partitions
from dugout.sources.scratch import materialize

BLOCK_SIZE = 1_000_000

_CONVERGENCE_TOLERANCE = 1e-9
_MAX_ITERATIONS = 500
_STATE_COLUMNS = ("block", "club_id", "opponent_id", "excess", "attack")


def _with_blocks(observations: DataFrame, block_size: int) -> DataFrame:
    """Assign each club's observations to one ``block``. If a league is split, opponents tend to be co-located."""
    club_window = "OVER (PARTITION BY club_id)"
    with_anchor = observations.selectExpr(
        "* EXCEPT (league_id)",
        f"min(league_id) {club_window} AS league_id",
        f"least(club_id, min(opponent_id) {club_window}) AS anchor",
    )
    block_counts = aggregate(
        with_anchor, ["league_id"], f"ceil(count(*) / {block_size}) AS pieces"
    )
    hub_flags = aggregate(with_anchor, ["anchor"], f"count(*) > {block_size} AS is_hub")
    salt_expr = "pmod(xxhash64(IF(is_hub, club_id, anchor)), pieces)"
    joined = join_summary(
        join_summary(with_anchor, block_counts, ["league_id"]), hub_flags, ["anchor"]
    )
    return joined.selectExpr("*", f"xxhash64(league_id, {salt_expr}) AS block")


def _aggregate_by_opponent(state: DataFrame) -> DataFrame:
    return aggregate(
        state,
        ["opponent_id"],
        "count(*) AS rounds_against",
        "sum(excess - attack) AS leaked",
    )


def _solve_blocks(state: DataFrame, penalty: float) -> DataFrame:
    """Fit each block's attack ratings with the other blocks held fixed.

    ``moved`` is the relative change in a rating, or null if the block shares no opponents and cannot affect others.
    """

    def solve(block: pa.Table) -> pa.Table:
        excess = block["excess"].to_numpy()
        initial_attack = block["attack"].to_numpy()
        rounds_against = block["rounds_against"].to_numpy()
        residual_sum = block["leaked"].to_numpy()
        club_idx, opponent_idx = (
            np.unique(block[column], return_inverse=True)[1]
            for column in ("club_id", "opponent_id")
        )
        rounds_for = np.bincount(club_idx)
        attack = initial_attack
        for _ in range(_MAX_ITERATIONS):
            weakness = (
                residual_sum
                - np.bincount(opponent_idx, attack - initial_attack)[opponent_idx]
            ) / (rounds_against + penalty)
            attack, prev_attack = (
                np.bincount(club_idx, excess - weakness) / (rounds_for + penalty)
            )[club_idx], attack
            if np.abs(attack - prev_attack).max() < _CONVERGENCE_TOLERANCE / 1000 * (
                1 + np.abs(excess).max() + np.abs(weakness).max()
            ):
                break
        else:
            raise RuntimeError(
                f"a penalty of {penalty} is too small for the ratings to settle"
            )
        shares_opponents = (
            np.bincount(opponent_idx)[opponent_idx] < rounds_against
        ).any()
        relative_change = (
            np.abs(attack - initial_attack) / (1 + np.abs(attack))
            if shares_opponents
            else pa.nulls(len(club_idx), "double")
        )
        return pa.table(
            {
                **{name: block[name] for name in _STATE_COLUMNS},
                "attack": attack,
                "moved": relative_change,
            }
        )

    with_totals = join_summary(state, _aggregate_by_opponent(state), ["opponent_id"])
    blocks = with_totals.repartition(compute_partitions(state.sparkSession), "block")
    schema = "block BIGINT, club_id BIGINT, opponent_id BIGINT, excess DOUBLE, attack DOUBLE, moved DOUBLE"
    return blocks.groupBy("block").applyInArrow(solve, schema)


def fit_club_ratings(
    observations: DataFrame, penalty: float, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Estimate the points each club ``scores`` and ``concedes`` against an average opponent.

    An observation is a club's mean ``points`` in one round, with ``club_id``, ``opponent_id`` and ``league_id``.
    """
    observations = materialize(observations)
    global_mean = observations.selectExpr("coalesce(avg(points), 0D)").first()[0]
    state = _with_blocks(observations, block_size).selectExpr(
        "*", f"points - {global_mean!r}D AS excess", "0D AS attack"
    )
    converged = []
    for _ in range(_MAX_ITERATIONS):
        state = materialize(_solve_blocks(state.select(*_STATE_COLUMNS), penalty))
        if state.filter(f"moved > {_CONVERGENCE_TOLERANCE}").isEmpty():
            break
        if not converged:
            # Blocks that share no opponent are already exact. The rest converge faster in fewer, larger blocks.
            converged = [state.filter("moved IS NULL")]
            coupled = state.filter("moved IS NOT NULL")
            state = coupled.withColumn(
                "block", pmod("block", math.ceil(coupled.count() / block_size))
            )
    else:
        raise RuntimeError(f"ratings did not settle in {_MAX_ITERATIONS} passes")

    fitted = union_by_name([*converged, state])
    attacks = aggregate(
        fitted, ["club_id"], "count(*) AS rounds_for", "max(attack) AS attack"
    )
    opponent_totals = _aggregate_by_opponent(fitted).withColumnRenamed(
        "opponent_id", "club_id"
    )
    return attacks.join(opponent_totals, "club_id", "full").selectExpr(
        "club_id",
        "coalesce(rounds_for, 0) AS rounds_for",
        "coalesce(rounds_against, 0) AS rounds_against",
        f"{global_mean!r}D + coalesce(attack, 0) AS scores",
        f"{global_mean!r}D + coalesce(leaked / (rounds_against + {penalty}D), 0) AS concedes",
    )
