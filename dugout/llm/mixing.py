"""Resample sources to target weights by entropy balancing, using only Spark SQL functions.

Every document starts with a sampling rate of 1. The word count of each source, and of each length bucket within it,
must match a target. The rates that meet these constraints and the cap with minimal KL divergence from the initial rates
are ``min(cap, exp(tilt * size))``, with one tilt per constraint (Hainmueller, "Entropy Balancing for Causal Effects",
2012). The tilts minimise the convex dual, whose gradient and Hessian are sums over documents, so each Newton iteration
is a single aggregation. Rates are then rounded to integer copy counts.

Tilts and cutoffs are joined in as lookup tables with a few rows per weighted source, and no text is shuffled.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    from_json,
    inline,
    lit,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from dugout.operators.ranks import with_ranks
from dugout.operators.relational import aggregate
from dugout.sources.scratch import materialize_as_table

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-4
_FILLING_PASSES = 3
_CONSTRAINT_KEYS = ["source_no", "band"]


def source_names(
    docs: DataFrame, source_col: str = "source", max_sources: int = 100_000
) -> list[str | None]:
    """Return the distinct sources in code point order, nulls last. Raise if there are more than ``max_sources``."""
    rows = (
        docs.select(source_col)
        .distinct()
        .orderBy(asc_nulls_last(source_col))
        .limit(max_sources + 1)
        .collect()
    )
    if len(rows) > max_sources:
        raise ValueError(
            f"more than {max_sources} sources; group them before giving them weights"
        )
    return [name for (name,) in rows]


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, cap: int
) -> list[float]:
    """Allocate ``total`` by weight, capping each source at ``cap`` times its size and redistributing the excess."""
    targets = [0.0] * len(sizes)
    remaining_weight = math.fsum(weights)
    for _, i in sorted(
        (sizes[i] / weight, i) for i, weight in enumerate(weights) if weight > 0
    ):
        targets[i] = float(
            min(cap * sizes[i], total * weights[i] / max(remaining_weight, weights[i]))
        )
        total -= targets[i]
        remaining_weight -= weights[i]
    return targets


def _build_source_lookup(
    docs: DataFrame, entries: Sequence, col_name: str, data_type: str
) -> DataFrame:
    """Build a lookup table of ``entries`` by ``source_no``, embedding them in a query plan once as one JSON literal."""
    entries_array = from_json(lit(json.dumps(entries)), f"ARRAY<{data_type}>")
    single_row_df = docs.sparkSession.range(0, 1, 1, 1)
    return materialize_as_table(
        single_row_df.select(posexplode(entries_array).alias("source_no", col_name))
    )


def _compute_priority_cutoffs(candidates_df: DataFrame) -> DataFrame:
    """Return, per source, the priority below which candidates fit the word budget ``room``, and their word count.

    Word counts are pre-aggregated into priority ``bins``, so only the bin where the budget runs out needs sorting.
    """

    def with_preceding_words(df: DataFrame, order_by: str) -> DataFrame:
        running_total = F.sum("words").over(
            Window.partitionBy("source_no").orderBy(order_by)
        )
        return df.withColumn("before", running_total - col("words"))

    binned_df = candidates_df.selectExpr("*", "floor(priority * bins) AS bin")
    bin_totals_df = with_preceding_words(
        aggregate(binned_df, ["source_no", "room", "bin"], "sum(size) AS words"), "bin"
    )
    in_budget_df = bin_totals_df.filter("before <= room")
    boundary_bins_df = aggregate(
        in_budget_df, ["source_no"], "max(bin) AS bin", "max(before) AS earlier_bins"
    )
    boundary_rows_df = binned_df.join(broadcast(boundary_bins_df), ["source_no", "bin"])
    by_priority_df = aggregate(
        boundary_rows_df,
        ["source_no", "room", "earlier_bins", "priority"],
        "sum(size) AS words",
    )
    cumulative_df = with_preceding_words(by_priority_df, "priority").withColumn(
        "before", expr("before + earlier_bins")
    )
    return aggregate(
        cumulative_df.selectExpr("*", "before + words <= room AS fits"),
        ["source_no"],
        "coalesce(min(priority) FILTER (WHERE NOT fits), 2) AS cut_off",
        "coalesce(min(before) FILTER (WHERE NOT fits), max(before + words)) AS words",
    )


def _round_sampling_rates(rates_df: DataFrame) -> tuple[DataFrame, Column]:
    """Return a table of per-source cutoffs and an expression for the integer copy count of rows joined to it.

    Rates are rounded down, then documents gain one copy in priority order until the target is met. Priorities follow
    Pareto sampling (Rosén, 1997), so a document is rounded up with probability close to the fractional part of its
    rate. Later passes fill the remaining shortfall with documents small enough to fit. The final pass takes the
    smallest first, and may overshoot by up to the shortfall.
    """
    frac = expr("rate - floor(rate)")
    uniform = (shiftrightunsigned("lot", 12) + 0.5) / 2.0**52
    pareto_priority = (
        uniform * (1 - frac) / (uniform * (1 - frac) + frac * (1 - uniform))
    )
    shortfall_aggs = (
        "max(target) - sum(floor(rate) * size) AS missing",
        f"max(target) * {_TOLERANCE}D AS negligible",
    )
    sources_df = materialize_as_table(
        aggregate(
            rates_df, ["source_no"], *shortfall_aggs, "ceil(sqrt(count(*))) AS bins"
        )
    )

    is_rounded_up = lit(False)
    for i, budget_factor in enumerate([1] * _FILLING_PASSES + [2]):
        if sources_df.filter("missing > negligible").isEmpty():
            break
        sources_df = sources_df.selectExpr(
            "*", f"IF(missing > negligible, {budget_factor} * missing, 0) AS room_{i}"
        )
        budget, size = col(f"room_{i}"), col("size")
        is_eligible = (frac > 0) & size.between(1, budget)
        priority = (
            pareto_priority
            if budget_factor == 1
            else try_divide(size - uniform, budget)
        )
        candidates_df = rates_df.join(broadcast(sources_df), "source_no").filter(
            is_eligible & ~is_rounded_up
        )
        cutoffs_df = _compute_priority_cutoffs(
            candidates_df.withColumns({"room": budget, "priority": priority})
        )
        updated_df = (
            sources_df.join(cutoffs_df, "source_no", "left")
            .fillna(0)
            .withColumn("missing", expr("missing - words"))
        )
        sources_df = materialize_as_table(
            updated_df.drop("words").withColumnRenamed("cut_off", f"cut_off_{i}")
        )
        is_rounded_up |= is_eligible & (priority < col(f"cut_off_{i}"))
    return sources_df, (floor("rate") + is_rounded_up.cast("int")).cast("int")


def _redraw_duplicate_priorities(
    df: DataFrame, duplicates_df: DataFrame, order_by: str
) -> DataFrame:
    """Salt duplicate sampling hashes with their rank, so rows with the same id and text are rounded independently."""
    if duplicates_df.isEmpty():
        return df
    ranked_df = with_ranks(
        df.join(duplicates_df, "lot", "left_semi").selectExpr(
            "*", f"{order_by} AS tie"
        ),
        "lot",
        "tie",
    )
    salted_df = ranked_df.withColumn("lot", xxhash64("lot", "rank")).select(df.columns)
    return df.join(duplicates_df, "lot", "left_anti").unionByName(salted_df)


@dataclass(frozen=True)
class SourceMixer:
    """Upsamples and downsamples documents to ``share`` times the total word count, split by source ``weights``.

    No document gets more than ``max_copies`` copies; a source's shortfall is redistributed to the others.
    ``length_power`` is the exponent of the size in the tilt: 1 measures entropy over documents, and 0 over words, which
    gives each source a uniform rate. With ``balance_lengths``, each power-of-two length bucket keeps its share of the
    source's words. Without it, long documents absorb most of the change.

    A null source is an ordinary source with the key ``None``. Sources without a weight are grouped into one with weight
    zero. Words are counted over full texts; a null or wordless text has size 0 and gets one copy unless its source's
    target is zero. Rounding depends only on ``seed``, source, id and text, so it is deterministic and handles null ids.
    Duplicate rows are rounded independently. Other columns are ignored, and empty input returns no rows.
    """

    weights: Mapping[str | None, float]
    share: float = 1.0
    max_copies: int = 3
    length_power: float = 1.0
    balance_lengths: bool = True
    seed: int = 0
    doc_id: str = "doc_id"
    text: str = "text"
    source: str = "source"

    def __post_init__(self):
        if (
            min(
                [
                    self.share,
                    self.length_power,
                    self.max_copies - 1,
                    *self.weights.values(),
                ]
            )
            < 0
        ):
            raise ValueError(
                "weights, share and length_power must not be negative, and max_copies must be positive"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan for each row: doc_id, size, source_size, target (of its source), rate and copies."""
        plan_df = self._with_copies(
            materialize_as_table(self._measured(docs).drop("row"))
        )
        return plan_df.select(
            "doc_id", "size", "source_size", "target", "rate", "copies"
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` unchanged, repeated according to its copy count in ``plan``."""
        stats_df = self._measured(docs)
        plan_df = self._with_copies(
            materialize_as_table(stats_df.drop("row")), whole=stats_df
        )
        return plan_df.selectExpr("row", "explode(array_repeat(0, copies))").select(
            "row.*"
        )

    def _measured(self, docs: DataFrame) -> DataFrame:
        word_count = regexp_count(
            coalesce(self.text, lit("")), lit(_WORD_PATTERN)
        ).cast("long")
        sampling_hash = xxhash64(lit(self.seed), self.source, self.doc_id, self.text)
        stats_df = docs.select(
            struct("*").alias("row"),
            col(self.doc_id).alias("doc_id"),
            col(self.source).alias("source"),
            inline(array(struct(word_count.alias("size"), sampling_hash.alias("lot")))),
        )
        lookup_df = _build_source_lookup(docs, list(self.weights), "name", "STRING")
        indexed_df = stats_df.join(
            broadcast(lookup_df), expr("source <=> name"), "left"
        ).drop("source", "name")
        length_bucket = "length(bin(size))" if self.balance_lengths else "0"
        return indexed_df.fillna({"source_no": len(self.weights)}).selectExpr(
            "*", f"{length_bucket} AS band"
        )

    def _with_copies(
        self, stats_df: DataFrame, whole: DataFrame | None = None
    ) -> DataFrame:
        """Compute rates and copy counts from the materialized ``stats_df``.

        Results are joined to ``whole`` (the same rows with their full payload) if given, and otherwise to ``stats_df``.
        """
        hash_counts_df = aggregate(stats_df, ["lot"], "count(*) AS holders")
        duplicates_df = materialize_as_table(hash_counts_df.filter("holders > 1"))
        stats_df = _redraw_duplicate_priorities(stats_df, duplicates_df, "size")
        tilts_df = broadcast(self._tilts(stats_df))
        cutoffs_df, copies = _round_sampling_rates(
            stats_df.join(tilts_df, _CONSTRAINT_KEYS).withColumn("rate", self._rate())
        )
        base_df = (
            stats_df
            if whole is None
            else _redraw_duplicate_priorities(
                whole, duplicates_df, "sha2(string(row), 256)"
            )
        )
        rates_df = base_df.join(tilts_df, _CONSTRAINT_KEYS).withColumn(
            "rate", self._rate()
        )
        return rates_df.join(broadcast(cutoffs_df), "source_no").withColumn(
            "copies", copies
        )

    def _rate(self) -> Column:
        return expr(
            f"IF(target > 0, least(exp(tilt * pow(size, {self.length_power})), {self.max_copies}), 0)"
        )

    def _constraints(self, by_size_df: DataFrame) -> DataFrame:
        """Return each constraint with its source's size and target, and the required ``ratio`` of target to size."""
        source_sizes = dict(
            aggregate(by_size_df, ["source_no"], "sum(words)").collect()
        )
        sizes = [source_sizes.get(i, 0) for i in range(len(self.weights) + 1)]
        targets = capped_targets(
            sizes, [*self.weights.values(), 0], self.share * sum(sizes), self.max_copies
        )
        entries = [
            {"source_size": size, "target": target}
            for size, target in zip(sizes, targets)
        ]
        sources_df = _build_source_lookup(
            by_size_df, entries, "source", "STRUCT<source_size: BIGINT, target: DOUBLE>"
        )
        buckets_df = (
            by_size_df.select(_CONSTRAINT_KEYS)
            .distinct()
            .join(broadcast(sources_df), "source_no")
        )
        return buckets_df.selectExpr(
            *_CONSTRAINT_KEYS,
            "source.*",
            "try_divide(source.target, source.source_size) AS ratio",
        )

    def _tilts(self, stats_df: DataFrame) -> DataFrame:
        """Use Newton's method to find the tilts where the dual's gradient (expected minus target words) is zero.

        Constraints cover disjoint documents, so the Hessian is diagonal. Steps use the log of the expected word count,
        which is nearly linear in the tilt. A step that leaves the bracket around the solution falls back to bisection.
        """
        by_size_df = materialize_as_table(
            aggregate(stats_df, [*_CONSTRAINT_KEYS, "size"], "sum(size) AS words")
        )
        cap = self.max_copies
        max_tilt = math.log(self.max_copies) + 1
        state_df = self._constraints(by_size_df).selectExpr(
            "*",
            f"IF(ratio >= {cap}, {max_tilt}D, 0D) AS tilt",
            "least(ln(ratio), 0) - 1 AS low",
            f"{max_tilt}D AS high",
        )
        state_cols = state_df.columns
        for _ in range(_MAX_ITERATIONS):
            sums_df = aggregate(
                by_size_df.join(broadcast(state_df), _CONSTRAINT_KEYS).withColumn(
                    "rate", self._rate()
                ),
                state_cols,
                "sum(words * rate) AS expected",
                "sum(words) * zeroifnull(ratio) AS wanted",
                f"sum(IF(rate < {cap}, words * rate * pow(size, {self.length_power}), 0)) AS hessian",
            )
            step_df = sums_df.selectExpr(
                "* EXCEPT (low, high)",
                f"abs(expected - wanted) <= {_TOLERANCE}D * wanted AS is_settled",
                "IF(expected < wanted, tilt, low) AS low",
                "IF(expected < wanted, high, tilt) AS high",
                # Cast to float: the sums' last digits depend on task completion order and must not affect the rates.
                "float(tilt + try_divide(ln(try_divide(wanted, expected)) * expected, hessian)) AS moved",
            )
            next_tilt = "IF(is_settled, tilt, IF(low < moved AND moved < high, moved, (low + high) / 2))"
            state_df = materialize_as_table(
                step_df.withColumn("tilt", expr(next_tilt)).select(
                    *state_cols, "is_settled"
                )
            )
            if state_df.filter("NOT is_settled").isEmpty():
                return state_df.select(
                    *_CONSTRAINT_KEYS, "source_size", "target", "tilt"
                )
        raise RuntimeError(f"the rates did not settle in {_MAX_ITERATIONS} iterations")
