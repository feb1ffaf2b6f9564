"""Build the athlete-round table: the latest report per athlete and round (a "stat") and its derived features."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from dugout.functions.numbers import threshold
from dugout.functions.windows import lead_expr, lag_expr, prior_mean, trailing_mean
from dugout.operators.partitioning import repartition_by_key
from dugout.operators.ranking import first_per_key
from dugout.rules import FORM_WINDOW_SIZE, SCOUT_CODES, SCOUT_COLUMNS

ATHLETE_ROUND_KEYS = ["athlete_id", "round_id"]
LATEST_REPORT_ORDER = "recorded_at DESC, record_id DESC"


def _scout_struct(field_exprs: Iterable[str]) -> str:
    return f"struct({', '.join(f'{expr} AS {column}' for expr, column in zip(field_exprs, SCOUT_COLUMNS))})"


_ZERO_SCOUT_STRUCT = _scout_struct("0D" for _ in SCOUT_CODES)


def newest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report per athlete and round, partially deduplicating before the shuffle."""
    return first_per_key(reports, ATHLETE_ROUND_KEYS, LATEST_REPORT_ORDER)


def get_latest_reports_by_athlete(reports: DataFrame) -> DataFrame:
    """Return the rows of ``newest_reports``, partitioned by athlete and sorted by round. Eagerly counts the input."""
    prev_round_expr = f"lag(round_id) OVER (PARTITION BY athlete_id ORDER BY round_id, {LATEST_REPORT_ORDER})"
    repartitioned = repartition_by_key(reports, "athlete_id", thin=newest_reports)
    return (
        repartitioned.selectExpr("*", f"{prev_round_expr} <=> round_id AS is_replaced")
        .filter("NOT is_replaced")
        .drop("is_replaced")
    )


def get_latest_stats(round_stats: DataFrame) -> DataFrame:
    """Return the latest stats per athlete and round, with the threshold parsed into numeric ``mpv_open``."""
    return get_latest_reports_by_athlete(round_stats).selectExpr(
        "* EXCEPT (mpv)", f"{threshold('mpv')} AS mpv_open"
    )


def collect_event_weights(scout_weights: DataFrame) -> dict[str, float]:
    """Return the points per event for each of ``SCOUT_CODES``, defaulting to 1. Collects at most one row per code."""
    configured_weights = dict(
        scout_weights.filter(f"code IN {SCOUT_CODES}")
        .select("code", "weight")
        .collect()
    )
    return {code: configured_weights.get(code, 1.0) for code in SCOUT_CODES}


def with_scout_points(
    stats: DataFrame, weights: Mapping[str, float], current_round: int
) -> DataFrame:
    """Replace the sparse map of event counts with ``scout_points``, a struct of points per event code.

    The struct is null for rounds not yet played. Its fields are never null.
    """
    field_exprs = (
        f"coalesce(scouts['{code}'], 0D) * {weights[code]}D + 0D"
        for code in SCOUT_CODES
    )
    return stats.selectExpr(
        "* EXCEPT (scouts)",
        f"""CASE WHEN round_id >= {current_round} THEN NULL
                 WHEN size(scouts) > 0 THEN {_scout_struct(field_exprs)}
                 ELSE {_ZERO_SCOUT_STRUCT} END AS scout_points""",
    )


def with_scout_form(scored_stats: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``scout_<code>_mean`` over the athlete's three previous stats.

    Spark recomputes a sliding window aggregate for every row and column. Lagging the three structs and summing them
    in generated code is much faster.
    """
    lag_exprs = {
        f"back_{offset}": lag_expr("scout_points", offset, within)
        for offset in range(FORM_WINDOW_SIZE, 0, -1)
    }
    non_null_count_expr = " + ".join(
        f"IF({name} IS NULL, 0D, 1D)" for name in lag_exprs
    )
    zero_filled = scored_stats.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in lag_exprs.items())
    ).selectExpr(
        f"* EXCEPT ({', '.join(lag_exprs)})",
        f"nullif({non_null_count_expr}, 0D) AS known",
        *(f"coalesce({name}, {_ZERO_SCOUT_STRUCT}) AS {name}" for name in lag_exprs),
    )
    sum_exprs = {
        column: " + ".join(f"{name}.{column}" for name in lag_exprs)
        for column in SCOUT_COLUMNS
    }
    mean_exprs = (
        f"({sum_expr}) / known AS {column}_mean"
        for column, sum_expr in sum_exprs.items()
    )
    return zero_filled.selectExpr(
        f"* EXCEPT (known, {', '.join(lag_exprs)})", *mean_exprs
    )


def with_closing_values(stats: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the previous points, the closing price and threshold (the next stat's opening values), and two deltas.

    ``points_surplus`` is points minus the opening threshold, and ``price_change`` is closing minus opening price.
    """
    return stats.selectExpr(
        "*",
        f"{lag_expr('points', within=within)} AS points_prev",
        f"{lead_expr('price_open', within)} AS price_close",
        f"{lead_expr('mpv_open', within)} AS mpv_close",
    ).selectExpr(
        "*",
        "points - mpv_open AS points_surplus",
        "price_close - price_open AS price_change",
    )


def with_form(
    stats: DataFrame, columns: Sequence[str] = ("points",), within: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_mean`` over the athlete's three previous stats."""
    return stats.selectExpr(
        "*",
        *(
            f"{prior_mean(column, within=within)} AS {column}_mean"
            for column in columns
        ),
    )


def with_price_means(closing_stats: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add rolling means of closing price, closing threshold and opening price over the current and two prior stats."""
    return closing_stats.selectExpr(
        "*",
        f"{trailing_mean('price_close', within=within)} AS price_mean",
        f"{trailing_mean('mpv_close', within=within)} AS mpv_mean",
        f"{trailing_mean('price_open', within=within)} AS price_open_mean",
    )


def with_athlete_means(
    closing_stats: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add all per-athlete rolling means to stats that have closing values, and flatten ``scout_points``."""
    features = with_scout_form(
        with_form(with_price_means(closing_stats, within), within=within), within
    )
    return features.selectExpr("* EXCEPT (scout_points)", "scout_points.*")


def with_athlete_features(
    stats: DataFrame,
    weights: Mapping[str, float],
    current_round: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add all features derived from an athlete's own history. All windows share one shuffle and one sort."""
    return with_athlete_means(
        with_closing_values(with_scout_points(stats, weights, current_round), within),
        within,
    )
