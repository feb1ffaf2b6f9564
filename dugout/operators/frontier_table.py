"""A persisted table of the Pareto frontiers for a round's tip sheets, so that later requests need only a lookup."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dugout.operators import frontiers, selection
from dugout.operators.bloom import apply_bloom_filter
from dugout.operators.relational import aggregate, join_summary, union_by_name
from dugout.operators.shortlist import POOL_OBJECTIVE_KEYS, offers
from dugout.sources.scratch import materialize, materialize_as_table
from dugout.sources.versions import Versions

_EDITION_KEYS = [*POOL_OBJECTIVE_KEYS, "edition"]
FRONTIER_KEYS = [*_EDITION_KEYS, "shape"]

_STEP_COLUMNS = ["cost", "value", "starter_ids", "bench_slots"]
_SCHEMA = """pool_id BIGINT, objective STRING, edition BIGINT, shape BIGINT, cost BIGINT, value BIGINT,
    starter_ids ARRAY<BIGINT>, bench_slots INT, previous_cost BIGINT, next_cost BIGINT"""

# Aggregate expression that computes an order-independent content hash of a pool's offers.
_EDITION_HASH = """xxhash64(sum(CAST(xxhash64(athlete_id, slot, cost, value) AS DECIMAL(20)))
    FILTER (WHERE slot IS NOT NULL)) AS edition"""

# Budgets are matched to steps in buckets of this many hundredths. A step spanning too many buckets matches any budget.
_BRACKET, _MOST_BRACKETS = 256, 4

# Maximum size in words of the Bloom filter of requested buckets, enough for about four million budgets at a time.
_FILTER_WORDS = 2**19


def _prefilter_steps_by_budget(steps: DataFrame, prepared: DataFrame) -> DataFrame:
    """Filter ``steps`` at scan time to those matching a request. The result may have duplicates and false positives.

    A frontier has far more steps than requested budgets. The null bucket is a wildcard for any budget of a frontier.
    """
    buckets_expr = f"explode(array(budget DIV {_BRACKET}, NULL)) AS bracket"
    requested_buckets = prepared.selectExpr(
        *_EDITION_KEYS, f"{frontiers.encode_shape('quotas')} AS shape", buckets_expr
    )
    first = f"cost DIV {_BRACKET}"
    last = f"(next_cost - 1) DIV {_BRACKET}"
    span_expr = f"explode_outer(IF({last} - {first} < {_MOST_BRACKETS}, sequence({first}, {last}), NULL)) AS bracket"
    return apply_bloom_filter(
        steps.selectExpr("*", span_expr),
        requested_buckets,
        "edition, shape, bracket",
        _FILTER_WORDS,
    )


@dataclass(frozen=True)
class FrontierTable:
    """A persistent cache of complete frontiers by pool, objective and shape. Each is built once, on first request.

    Frontiers are keyed by ``edition``, the content hash of the pool's offers, so they never go stale and correcting a
    tip rebuilds only the frontiers of its pool and objective. A step is optimal for budgets from its ``cost`` up to
    ``next_cost``. Every frontier, even an empty one, also has a marker row with a null ``cost``.
    """

    pool_offers: DataFrame
    sheets: DataFrame
    versions: Versions

    @classmethod
    def of(
        cls, candidates: DataFrame, current_round: int, output_dir: str
    ) -> FrontierTable:
        """Open the round's table under ``output_dir``, computing the edition hash of each tip sheet once."""
        pool_offers = offers(candidates, current_round)
        sheets = materialize_as_table(
            aggregate(
                pool_offers, POOL_OBJECTIVE_KEYS, _EDITION_HASH, selection.RESERVES_SQL
            )
        )
        path = f"{output_dir}/frontiers/as_of_round={current_round}"
        return cls(pool_offers, sheets, Versions(candidates.sparkSession, path))

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Persist any missing frontiers and return the distinct requests with their ``edition`` and ``reserves``."""
        prepared = materialize_as_table(
            requests.distinct().join(self.sheets, POOL_OBJECTIVE_KEYS, "left")
        )
        self._extend(
            frontiers.aggregate_demand(
                prepared.filter("edition IS NOT NULL"), _EDITION_KEYS
            )
        )
        return prepared

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return each distinct request with its ``status``, optimal squad and ``bench_ids``."""
        prepared = self.prepare(requests)
        steps = self._steps_for(
            _prefilter_steps_by_budget(self.steps(), prepared), prepared, "cost <= high"
        )
        return selection.reserves_to_bench(
            selection.solve_from_frontiers(
                steps, prepared.drop("edition"), POOL_OBJECTIVE_KEYS
            )
        )

    def upgrades(self, requests: DataFrame) -> DataFrame:
        """Return each distinct request with its ``shape``, the ``best`` step within its budget, and the ``upgrade``.

        The upgrade is the cheapest squad with a higher value, or the cheapest overall if none is within budget.
        ``best`` and ``upgrade`` are structs, null if no such squad exists. Duplicate requests are evaluated once.
        """
        prepared = self.prepare(requests)
        keys = [*POOL_OBJECTIVE_KEYS, "shape"]
        steps = self._steps_for(
            self.steps(), prepared, "(previous_cost <= high) IS NOT FALSE"
        )
        with_shape = prepared.selectExpr(
            *requests.columns, f"{frontiers.encode_shape('quotas')} AS shape"
        )
        budgets = (
            with_shape.filter("shape IS NOT NULL").select(*keys, "budget").distinct()
        )
        steps_and_budgets = union_by_name(
            [
                steps.selectExpr(
                    *keys,
                    "cost AS budget",
                    f"struct({', '.join(_STEP_COLUMNS)}) AS step",
                ),
                budgets,
            ]
        )
        window_template = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {{}} ROWS UNBOUNDED PRECEDING)"
        adjacent_steps = steps_and_budgets.selectExpr(
            "*",
            f"max(step) {window_template.format('budget, step IS NULL')} AS best",
            f"min(step) {window_template.format('budget DESC, step IS NOT NULL')} AS upgrade",
        )
        return with_shape.join(
            adjacent_steps.filter("step IS NULL").drop("step"), budgets.columns, "left"
        )

    def steps(self) -> DataFrame:
        """Return the frontier steps of all editions, excluding marker rows."""
        return self._rows().filter("cost IS NOT NULL")

    def _extend(self, demand: DataFrame) -> None:
        """Build the frontiers in the deduplicated ``demand`` that are not stored yet and append them in one commit."""
        missing = demand.selectExpr(*FRONTIER_KEYS, *frontiers.ANY_BUDGET)
        pool_offers = self.pool_offers
        if self.versions.committed():
            missing = materialize(
                missing.join(
                    self._rows().filter("cost IS NULL"), FRONTIER_KEYS, "left_anti"
                )
            )
            if missing.isEmpty():
                return
            pool_offers = join_summary(
                pool_offers,
                missing.select(POOL_OBJECTIVE_KEYS).distinct(),
                POOL_OBJECTIVE_KEYS,
                "left_semi",
            )
        steps = frontiers.filter_pareto_optimal(
            frontiers.build_requested_frontiers(
                pool_offers, missing, POOL_OBJECTIVE_KEYS
            ),
            FRONTIER_KEYS,
        )
        cost_window = f"OVER (PARTITION BY {', '.join(FRONTIER_KEYS)} ORDER BY cost)"
        linked_steps = steps.selectExpr(
            "*",
            f"lag(cost) {cost_window} AS previous_cost",
            f"lead(cost) {cost_window} AS next_cost",
        )
        self.versions.write(
            union_by_name([linked_steps, missing.select(FRONTIER_KEYS)])
        )

    @staticmethod
    def _steps_for(
        steps: DataFrame, prepared: DataFrame, upper_bound_predicate: str
    ) -> DataFrame:
        """Return the current edition's ``steps`` from each frontier's ``low`` budget up to the given ``high`` bound."""
        keys_match = " AND ".join(f"step.{key} = wanted.{key}" for key in FRONTIER_KEYS)
        join_condition = expr(
            f"{keys_match} AND {upper_bound_predicate} AND (next_cost > low) IS NOT FALSE"
        )
        demand = frontiers.aggregate_demand(prepared, _EDITION_KEYS).alias("wanted")
        return (
            steps.alias("step")
            .join(demand, join_condition, "left_semi")
            .select(*POOL_OBJECTIVE_KEYS, "shape", *_STEP_COLUMNS)
        )

    def _rows(self) -> DataFrame:
        paths = [version.path for version in self.versions.committed()]
        return self.versions.spark.read.load(paths, "parquet", _SCHEMA)
