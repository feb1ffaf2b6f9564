"""Points model experiments: feature analysis, backtesting, tuning and a challenger model."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from dugout.functions.errors import regression_metric_exprs
from dugout.functions.numbers import double_literal, rounded, tenth
from dugout.operators.least_squares import LeastSquaresSummary, summarize_by_key
from dugout.operators.panel import CLUB_MEANS
from dugout.operators.points_model import (
    FEATURE_GROUPS,
    FEATURES,
    RoundSummaries,
    encode,
    fill_missing_features,
    predict_by_key,
)
from dugout.operators.relational import aggregate, union_by_name
from dugout.operators.scaler import Bounds, Scaler
from dugout.operators.stats import ATHLETE_ROUND_KEYS
from dugout.plans.features import build_player_features
from dugout.plans.forecasts import (
    materialize_by_split,
    build_model_input,
    model_rows,
    report_metrics,
    get_model_snapshot,
)
from dugout.rules import SEASON, Season
from dugout.session import run_concurrently
from dugout.sources.scratch import materialize, new_scratch_path
from dugout.sources.snapshots import Snapshot
from dugout.sources.tables import Tables, small_table

_LABEL_AND_FEATURES = ("points", *FEATURES)
_PENALTY_EXPONENTS = range(-6, 1)

# Tolerance for out-of-range checks, since means of equal values can differ by floating-point error.
_ERROR_TOLERANCE = 1e-6

# Fractions of the label variance: the tolerance for MSE ties, and the improvement a feature must exceed to be added.
_TIE, _WORTH_ADDING = 1e-9, 1e-4


def _unpivot_columns(
    df: DataFrame, keep: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into ``index`` and ``value``. Grouping by index is much cheaper than grouping by name."""
    return df.selectExpr(
        *keep, f"posexplode(array({', '.join(columns)})) AS (index, value)"
    )


def _build_feature_lookup(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    return small_table(spark, enumerate(columns), "index INT, feature STRING")


def feature_ranges(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return the training range of the label and each feature, with counts of out-of-range eval and test values."""
    unpivoted = _unpivot_columns(
        materialize_by_split(model_rows(spark, data_dir, season)),
        ["split"],
        _LABEL_AND_FEATURES,
    )
    train_stats = aggregate(
        unpivoted.filter("split = 'train'"),
        ["index"],
        "min(value) AS train_min",
        "max(value) AS train_max",
    )
    ranges = _build_feature_lookup(spark, _LABEL_AND_FEATURES).join(
        train_stats, "index", "left"
    )
    is_out_of_range = f"value NOT BETWEEN train_min - {_ERROR_TOLERANCE} AND train_max + {_ERROR_TOLERANCE}"
    # The ranges have one row per column, so they are safe to broadcast regardless of input size.
    holdout_stats = aggregate(
        unpivoted.filter("split != 'train'").join(ranges.hint("broadcast"), "index"),
        ["index"],
        "min(value) AS later_min",
        "max(value) AS later_max",
        f"count_if({is_out_of_range} AND split = 'eval') AS eval_outside",
        f"count_if({is_out_of_range} AND split = 'test') AS test_outside",
    )
    return ranges.join(holdout_stats, "index", "left").selectExpr(
        "feature",
        "train_min",
        "train_max",
        "least(train_min, later_min) AS overall_min",
        "greatest(train_max, later_max) AS overall_max",
        "coalesce(eval_outside, 0) AS eval_outside",
        "coalesce(test_outside, 0) AS test_outside",
    )


def scaled_model_rows(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Min-max scale the label and features so that the training range maps to [0, 1].

    Eval and test values are not clipped. Columns that are constant in training are only shifted.
    """
    model_input = materialize_by_split(model_rows(spark, data_dir, season))
    scaler = Scaler.fit(model_input.filter("split = 'train'"), _LABEL_AND_FEATURES)
    return scaler.scale(
        model_input.selectExpr(*ATHLETE_ROUND_KEYS, "split", *_LABEL_AND_FEATURES)
    )


def unscaled_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
) -> DataFrame:
    """Inverse-transform scaled predictions and labels to points, using both training and full-table bounds.

    Only the training bounds invert the scaling; the full-table bounds show the error caused by using the wrong ones.
    Writes the training ranges to ``scaler``, the eval and test rows scaled with them to ``scaled_rows``, and the eval
    metrics for each ``bounds`` value to ``metrics``.
    """
    output_dir = output_dir or new_scratch_path(spark, "unscaled")
    feature_exprs = (
        f"{expr} AS {feature}"
        for feature, expr in zip(FEATURES, fill_missing_features())
    )
    players = encode(build_player_features(Tables(spark, data_dir), season), season)
    model_input = materialize_by_split(
        players.selectExpr(*ATHLETE_ROUND_KEYS, "split", "points", *feature_exprs)
    )
    train_df = model_input.filter("split = 'train'")
    scaler_snapshot = Snapshot(spark, output_dir, "scaler")
    model, scaler, full_table_scaler = run_concurrently(
        spark,
        lambda: RoundSummaries.of(train_df).fit(season.train_rounds),
        lambda: Scaler.from_table(
            scaler_snapshot.replace(
                Scaler.fit(train_df, _LABEL_AND_FEATURES).to_table(spark)
            )
        ),
        lambda: Scaler.fit(model_input, ["points"]),
    )
    predictions = model.predict(model_input.filter("split != 'train'")).drop(
        "predicted"
    )
    scaled = Snapshot(spark, output_dir, "scaled_rows", season.current_round).replace(
        scaler.scale(predictions, predicted_raw=scaler.bounds["points"])
    )

    def inverse_transform(name: str, bounds: Bounds) -> DataFrame:
        with_scaled_copies = scaled.selectExpr(
            "*", "points AS points_scaled", "predicted_raw AS predicted_scaled"
        )
        return scaler.unscale(
            with_scaled_copies, points=bounds, predicted_raw=bounds
        ).selectExpr(
            f"'{name}' AS bounds",
            *ATHLETE_ROUND_KEYS,
            *(
                f"{double_literal(value)} AS {field}"
                for field, value in bounds._asdict().items()
            ),
            "points_scaled",
            "predicted_scaled",
            f"{rounded('points', 6)} AS points_restored",
            f"{tenth('predicted_raw')} AS predicted",
            "split",
        )

    bounds_by_name = {
        "train": scaler.bounds["points"],
        "table": full_table_scaler.bounds["points"],
    }
    unscaled_dfs = {
        name: inverse_transform(name, bounds) for name, bounds in bounds_by_name.items()
    }
    metric_dfs = (
        df.filter("split = 'eval'").selectExpr(
            f"'{name}' AS model",
            *regression_metric_exprs("predicted", "points_restored"),
        )
        for name, df in unscaled_dfs.items()
    )
    report_metrics(union_by_name(metric_dfs), output_dir, season.current_round)
    return union_by_name(unscaled_dfs.values()).drop("split")


def target_correlations(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Compute each feature's Pearson correlation with points in the train and eval splits, over non-null pairs."""
    labelled = build_model_input(Tables(spark, data_dir), season).filter(
        "split != 'test' AND points IS NOT NULL"
    )
    pairs = _unpivot_columns(
        labelled, ["split = 'train' AS is_train", "points"], FEATURES
    ).filter("value IS NOT NULL")
    correlations = aggregate(
        pairs,
        ["is_train", "index"],
        "count(*) AS pairs",
        # Spark's corr raises an error on a constant column.
        """IF(min(value) < max(value) AND min(points) < max(points),
              try_divide(covar_pop(value, points), stddev_pop(value) * stddev_pop(points)), NULL) AS correlation""",
    )
    feature_splits = _build_feature_lookup(spark, FEATURES).selectExpr(
        "*", "explode(array(true, false)) AS is_train"
    )
    return feature_splits.join(correlations, ["is_train", "index"], "left").selectExpr(
        "IF(is_train, 'train', 'eval') AS split",
        "feature",
        "coalesce(pairs, 0) AS pairs",
        "correlation",
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Evaluate the points model on each past round, training only on the rounds before it."""
    labelled = build_model_input(Tables(spark, data_dir), season).filter(
        "split != 'test' AND points IS NOT NULL"
    )
    model_input = materialize(labelled)
    summaries = RoundSummaries.of(model_input)
    models = {
        round_id: summaries.fit(train_rounds)
        for round_id, train_rounds in season.backtest_rounds().items()
    }
    predictions = predict_by_key(
        model_input,
        "round_id",
        {round_id: model.weights for round_id, model in models.items()},
    )
    metrics = aggregate(
        predictions, ["round_id"], *regression_metric_exprs("predicted", "points")
    )
    train_counts = [(round_id, model.train_rows) for round_id, model in models.items()]
    return (
        small_table(spark, train_counts, "round_id INT, train_rows BIGINT")
        .join(metrics, "round_id", "left")
        .fillna(0, "eval_rows")
    )


def _mean_squared_error(
    summary: LeastSquaresSummary | None, weights: np.ndarray | None
) -> float | None:
    if summary is None or not summary.rows or weights is None:
        return None
    return summary.squared_error(weights) / summary.rows


def _cross_validated_error(
    folds: Sequence[LeastSquaresSummary], penalty: float
) -> float | None:
    """Return the cross-validated MSE with scaling shared across folds, or None with fewer than two non-empty folds."""
    full_summary = LeastSquaresSummary.merged(folds)
    folds = [fold for fold in folds if fold.rows]
    if len(folds) < 2:
        return None
    total_squared_error = 0.0
    for held_out in folds:
        train_summary = LeastSquaresSummary.merged(
            fold for fold in folds if fold is not held_out
        )
        total_squared_error += held_out.squared_error(
            train_summary.scaled_like(full_summary).fit(penalty=penalty)
        )
    return total_squared_error / full_summary.rows


def _select_best_exponent(errors: dict[int, float | None]) -> int | None:
    """Return the exponent with the lowest error, breaking ties by the largest exponent."""
    valid_exponents = [
        exponent for exponent, error in errors.items() if error is not None
    ]
    return min(
        valid_exponents,
        key=lambda exponent: (errors[exponent], -exponent),
        default=None,
    )


def ridge_penalty_search(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Evaluate ridge penalties of 10 ** exponent with leave-one-round-out cross-validation on the training rounds."""
    summaries = RoundSummaries.of(build_model_input(Tables(spark, data_dir), season))
    folds = [
        summaries.by_round[round_id]
        for round_id in season.train_rounds
        if round_id in summaries.by_round
    ]
    train_summary = LeastSquaresSummary.merged(folds)
    eval_summary = summaries.over(season.eval_rounds)
    cv_errors = {
        exponent: _cross_validated_error(folds, 10.0**exponent)
        for exponent in _PENALTY_EXPONENTS
    }
    best_exponent = _select_best_exponent(cv_errors)
    rows = []
    for exponent, cv_mse in cv_errors.items():
        weights = train_summary.fit(penalty=10.0**exponent) if train_summary else None
        rows.append(
            (
                exponent,
                cv_mse,
                _mean_squared_error(eval_summary, weights),
                exponent == best_exponent,
            )
        )
    return small_table(
        spark, rows, "exponent INT, cv_mse DOUBLE, eval_mse DOUBLE, chosen BOOLEAN"
    )


def feature_group_ablation(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Refit the points model without each feature group in turn and return the train and eval MSE."""
    summaries = RoundSummaries.of(build_model_input(Tables(spark, data_dir), season))
    train_summary = summaries.over(season.train_rounds)
    eval_summary = summaries.over(season.eval_rounds)
    rows = []
    for group, dropped in {"none": (), **FEATURE_GROUPS}.items():
        weights = (
            train_summary.fit(without=[FEATURES.index(feature) for feature in dropped])
            if train_summary
            else None
        )
        errors = _mean_squared_error(train_summary, weights), _mean_squared_error(
            eval_summary, weights
        )
        rows.append((group, len(FEATURES) - len(dropped), *errors))
    return small_table(
        spark, rows, "dropped STRING, features INT, train_mse DOUBLE, eval_mse DOUBLE"
    )


def _forward_selection(
    train_summary: LeastSquaresSummary, feature_names: Sequence[str]
) -> Iterator[list[int]]:
    """Yield the selected feature indices at each step, starting empty and adding the feature that lowers MSE most."""

    def compute_mse(indices: list[int]) -> float:
        subset_summary = train_summary.of_features(indices)
        return _mean_squared_error(subset_summary, subset_summary.fit())

    selected, variance = [], compute_mse([])
    yield selected
    while train_summary.label_varies() and len(selected) < len(feature_names):
        errors = {
            index: compute_mse([*selected, index])
            for index in range(len(feature_names))
            if index not in selected
        }
        min_error = min(errors.values())
        if compute_mse(selected) - min_error <= _WORTH_ADDING * variance:
            return
        tied_indices = (
            index for index in errors if errors[index] <= min_error + _TIE * variance
        )
        selected = [*selected, min(tied_indices, key=feature_names.__getitem__)]
        yield selected


def feature_list_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
    candidates: Sequence[str] = (*FEATURES, *CLUB_MEANS),
) -> DataFrame:
    """Run forward feature selection for the points model and choose the step with the lowest eval MSE.

    Club means are lagged by one round. All fits share a single pass over the data. Writes the selected model and its
    features to ``points_model``, and its predictions for the upcoming round to ``predictions``.
    """
    output_dir = output_dir or new_scratch_path(spark, "feature-search")
    model_input = materialize_by_split(
        build_model_input(Tables(spark, data_dir), season, candidates)
    )
    summaries = RoundSummaries.of(model_input, candidates)
    train_summary = summaries.over(season.train_rounds)
    eval_summary = summaries.over(season.eval_rounds)
    steps = []
    for indices in (
        _forward_selection(train_summary, candidates)
        if train_summary and train_summary.rows
        else ()
    ):
        weights = train_summary.of_features(indices).fit()
        errors = (
            _mean_squared_error(summary and summary.of_features(indices), weights)
            for summary in (train_summary, eval_summary)
        )
        steps.append(
            (len(indices), candidates[indices[-1]] if indices else None, *errors)
        )
    eval_results = [
        (eval_mse, step) for step, _, _, eval_mse in steps if eval_mse is not None
    ]
    best_step = min(eval_results)[1] if eval_results else len(steps) - 1

    model = summaries.fit(
        season.train_rounds,
        only=[feature for _, feature, _, _ in steps[1 : best_step + 1]],
    )
    get_model_snapshot(spark, output_dir).replace(model.to_table(spark))
    predictions = model.predict(model_input.filter("split = 'test'")).select(
        *ATHLETE_ROUND_KEYS, "predicted_raw", "predicted"
    )
    Snapshot(spark, output_dir, "predictions", season.current_round).replace(
        predictions
    )
    schema = (
        "step INT, feature STRING, train_mse DOUBLE, eval_mse DOUBLE, chosen BOOLEAN"
    )
    return small_table(spark, [(*step, step[0] == best_step) for step in steps], schema)


def _apply_residual_correction(
    base_weights: np.ndarray | None, folds: Sequence[LeastSquaresSummary]
) -> np.ndarray | None:
    """Add a ridge fit of the residuals in ``folds`` to ``base_weights`` if it lowers the cross-validated error."""
    if base_weights is None:
        return None
    residuals = [fold.residuals(base_weights) for fold in folds]
    cv_errors = {
        exponent: _cross_validated_error(residuals, 10.0**exponent)
        for exponent in _PENALTY_EXPONENTS
    }
    exponent = _select_best_exponent(cv_errors)
    if exponent is None or cv_errors[exponent] >= _mean_squared_error(
        LeastSquaresSummary.merged(folds), base_weights
    ):
        return base_weights
    return base_weights + LeastSquaresSummary.merged(residuals).fit(
        penalty=10.0**exponent
    )


def nonlinear_points_model(
    spark: SparkSession,
    data_dir: str,
    season: Season = SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict points with a challenger model in which every feature interacts with position.

    Each position gets a correction to all of the linear model's weights. The correction is regularized with a ridge
    penalty tuned on the training rounds, so a position with little data stays close to the shared model. Writes both
    models' eval metrics to ``metrics``.
    """
    model_input = materialize_by_split(
        build_model_input(Tables(spark, data_dir), season)
    )
    flags = FEATURE_GROUPS["position"]
    # Positions are indexed from 1 in flag order. Index 0 means no flag is set.
    position_expr = " + ".join(
        f"{index} * {flag}" for index, flag in enumerate(flags, 1)
    )
    num_positions = len(flags) + 1
    folds = summarize_by_key(
        model_input.filter("split = 'train'"),
        f"round_id * {num_positions} + {position_expr}",
        fill_missing_features(),
        "points",
    )
    base_weights = LeastSquaresSummary.merged(folds.values()).fit() if folds else None
    weights_by_position = {
        index: _apply_residual_correction(
            base_weights,
            [
                fold
                for key, fold in sorted(folds.items())
                if key % num_positions == index
            ],
        )
        for index in range(num_positions)
    }

    holdout_df = model_input.filter("split != 'train'")
    with_baseline = (
        predict_by_key(holdout_df, "0", {0: base_weights})
        .drop("predicted")
        .withColumnRenamed("predicted_raw", "linear")
    )
    predictions = predict_by_key(with_baseline, position_expr, weights_by_position)
    eval_predictions = predictions.filter("split = 'eval'").selectExpr(
        "points",
        "stack(2, 'linear', linear, 'interaction', predicted_raw) AS (model, predicted)",
    )
    metrics = aggregate(
        eval_predictions, ["model"], *regression_metric_exprs("predicted", "points")
    )
    report_metrics(
        metrics,
        output_dir or new_scratch_path(spark, "challenger"),
        season.current_round,
    )
    return predictions.selectExpr(
        *ATHLETE_ROUND_KEYS, "split", "points", "predicted_raw AS predicted"
    )
