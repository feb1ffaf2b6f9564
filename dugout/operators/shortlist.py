"""Prune pools of any size to the few athletes that can appear in an optimal squad.

An *offer* is an eligible athlete in a pool: the pool's key columns, ``athlete_id``, ``slot`` (the position's index in
the quotas) and an integer ``cost`` and ``value``. An offer dominates another in the same pool and position if its cost
is no higher and its value no lower, with exact ties going to the lower id. A squad that needs ``depth`` athletes in a
position never selects an offer with ``depth`` dominators, since at least one of them is available to replace it.

A *line* is a pool's shortlisted offers for one position, one row per offer. An offer with a null slot is never
selected. It is a placeholder that gives a pool with no eligible athletes a shortlist row, with a null athlete.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dugout.functions.numbers import fixed_point
from dugout.functions.once import expand_struct_once
from dugout.functions.positions import IS_LIKELY, SLOT, counts_array
from dugout.operators.ranking import top_per_key
from dugout.operators.relational import aggregate, join_summary
from dugout.rules import MAX_QUOTA, OBJECTIVES, POSITIONS
from dugout.session import compute_partitions

POOL_OBJECTIVE_KEYS = ["pool_id", "objective"]

# The width of a price band, in hundredths.
_PRICE_BAND_WIDTH = 2048

# SQL aggregate for the maximum quota per position across a pool's requests.
DEPTHS_SQL = f"array({', '.join(f'max(quotas[{slot}])' for slot in range(len(POSITIONS)))}) AS depths"

# With offers sorted by cost, an offer's dominators are the preceding ones of equal or higher value. A single pass that
# tracks the top ``depth`` values finds them without a self-join. Appending to an array copies it, so retained offers
# are accumulated in small chunks that are flattened at the end.
_EMPTY_SHORTLIST_SQL = (
    "transform(slice(by_cost, 1, 0), offer -> struct(offer, 0L AS dominators))"
)
_DOMINANCE_SWEEP_SQL = f"""aggregate(
    sequence(1, size(by_cost) + 1, 64),
    struct(slice(by_cost.value, 1, 0) AS best, array({_EMPTY_SHORTLIST_SQL}) AS runs),
    (before, start) -> aggregate(
        slice(by_cost, start, 64),
        struct(before.best, {_EMPTY_SHORTLIST_SQL} AS run),
        (so_far, offer) -> IF(get(so_far.best, depth - 1) >= offer.value, so_far, struct(
            slice(sort_array(array_append(so_far.best, offer.value), false), 1, depth) AS best,
            array_append(so_far.run, struct(
                offer, bigint(size(filter(so_far.best, best -> best >= offer.value))) AS dominators)) AS run)),
        swept -> struct(swept.best, array_append(before.runs, swept.run) AS runs)),
    swept -> struct(flatten(swept.runs).offer AS line, flatten(swept.runs).dominators))"""


def eligible(candidates: DataFrame, current_round: int) -> DataFrame:
    """Filter to current-round candidates who are likely to play and have a price, and add ``slot`` and ``cost``."""
    eligible_candidates = candidates.filter(
        f"round_id = {current_round} AND {IS_LIKELY} AND price_open >= 0"
    )
    return eligible_candidates.selectExpr(
        "*", f"{SLOT} AS slot", f"{fixed_point('price_open')} AS cost"
    )


def offers(
    candidates: DataFrame, current_round: int, objectives: Sequence[str] = OBJECTIVES
) -> DataFrame:
    """Return one offer per eligible candidate and non-null objective, with ``value`` in hundredths."""
    map_entries_sql = ", ".join(
        f"'{objective}', {objective}" for objective in objectives
    )
    athlete_columns = ("pool_id", "athlete_id", "slot", "cost", "price_open")
    return (
        eligible(candidates, current_round)
        .select(*athlete_columns, *objectives)
        .distinct()
        .selectExpr(
            *athlete_columns, f"explode(map({map_entries_sql})) AS (objective, tip)"
        )
        .filter("tip IS NOT NULL")
        .selectExpr("*", f"{fixed_point('tip')} AS value")
    )


def _top_offers_per_price(
    pool_offers: DataFrame, pool_keys: Sequence[str], max_depth: int
) -> DataFrame:
    """Return the top ``max_depth`` offers per pool, position and price, ranked in ``price_rank``."""
    return top_per_key(
        pool_offers,
        [*pool_keys, "slot", "cost"],
        "value DESC, athlete_id",
        max_depth,
        "price_rank",
    )


def _prune_dominated(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], predicate: str
) -> DataFrame:
    """Prune the offers matching ``predicate`` to one ``line`` array per key, with each offer's ``dominators`` count."""
    entry_expr = f"struct(cost, -value AS loss, athlete_id, struct({', '.join(fields)}) AS offer)"
    by_cost_expr = f"sort_array(collect_list({entry_expr}) FILTER (WHERE {predicate})).offer AS by_cost"
    return aggregate(df, keys, by_cost_expr).selectExpr(
        *keys, expand_struct_once(_DOMINANCE_SWEEP_SQL)
    )


def _prune_within_bands(
    ranked_offers: DataFrame,
    pool_keys: Sequence[str],
    depths_expr: str,
    carry: Sequence[str],
) -> DataFrame:
    """Keep offers with fewer dominators in their price band than their ``depth`` in the SQL array ``depths_expr``.

    A band holds at most ``depth`` offers per price, regardless of pool size.
    """
    keys = [*pool_keys, "slot", "depth"]
    fields = ["athlete_id", "cost", "value", *carry]
    banded = ranked_offers.selectExpr(
        "*",
        f"get({depths_expr}, slot) AS depth",
        f"cost DIV {_PRICE_BAND_WIDTH} AS band",
    )
    pruned_bands = _prune_dominated(
        banded.repartition(*pool_keys, "slot", "band"),
        [*keys, "band"],
        fields,
        "price_rank <= depth",
    )
    return pruned_bands.selectExpr(*keys, "inline_outer(line)")


def build_shortlist(
    pool_offers: DataFrame,
    pool_keys: Sequence[str],
    depths: Sequence[int],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Shortlist offers for squads with at most ``depths`` athletes per position, passing ``carry`` columns through."""
    return _prune_within_bands(
        _top_offers_per_price(pool_offers, pool_keys, max(depths)),
        pool_keys,
        counts_array(depths),
        carry,
    )


def build_requested_shortlists(
    pool_offers: DataFrame, demand: DataFrame, pool_keys: Sequence[str]
) -> DataFrame:
    """Shortlist offers for all of a pool's requests. ``demand`` has the ``DEPTHS_SQL`` result per requested pool."""
    return _prune_within_bands(
        join_summary(
            _top_offers_per_price(pool_offers, pool_keys, MAX_QUOTA), demand, pool_keys
        ),
        pool_keys,
        "depths",
        (),
    )


def prune_across_bands(shortlist: DataFrame, pool_keys: Sequence[str]) -> DataFrame:
    """Prune across price bands and return each ``line`` as a cost-sorted array, with its ``dominators`` counts."""
    keys = [*pool_keys, "slot", "depth"]
    repartitioned = shortlist.repartition(
        compute_partitions(shortlist.sparkSession), *pool_keys, "slot"
    )
    return _prune_dominated(
        repartitioned,
        keys,
        [name for name in shortlist.columns if name not in keys],
        "athlete_id IS NOT NULL",
    )
