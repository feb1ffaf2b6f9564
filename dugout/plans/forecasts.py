"""Preparing, training and applying the points and price models."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dugout.functions.errors import regression_metric_exprs
from dugout.functions.numbers import is_in
from dugout.operators.forecast import Forecast, forecast, select_forecast_input
from dugout.operators.least_squares import fit_per_key
from dugout.operators.points_model import (
    FEATURES,
    DesignMatrix,
    PointsModel,
    RoundSummaries,
    fill_missing_features,
    with_predictions,
)
from dugout.operators.price_model import fitted_line, predicted_change, price_moves
from dugout.operators.ranks import with_ranks
from dugout.operators.relational import (
    aggregate,
    aggregate_with_total,
    join_summary,
    union_by_name,
)
from dugout.operators.stats import (
    ATHLETE_ROUND_KEYS,
    get_latest_stats,
    with_closing_values,
)
from dugout.plans.features import build_player_features, with_previous_club_means
from dugout.rules import COACH, SEASON, Season
from dugout.session import run_concurrently
from dugout.sources.scratch import materialize, materialize_as_table, new_scratch_path
from dugout.sources.snapshots import Snapshot
from dugout.sources.tables import Tables, small_table

log = logging.getLogger(__name__)

_BASE_COLUMNS = (*ATHLETE_ROUND_KEYS, "league_id", "split", "points")


def _build_player_design(
    tables: Tables, season: Season, features: Sequence[str], categorical: Sequence[str]
) -> DesignMatrix:
    players = with_previous_club_means(
        build_player_features(tables, season), tables, season, features
    )
    return DesignMatrix.of(players, season, features, categorical)


def build_design_matrix(
    tables: Tables,
    season: Season,
    features: Sequence[str] = FEATURES,
    categorical: Sequence[str] = (),
    *extra_columns: str,
) -> DesignMatrix:
    """Build the train, eval and test rows with label, features and ``extra_columns``. Missing features stay null."""
    design = _build_player_design(tables, season, features, categorical)
    columns = dict.fromkeys([*_BASE_COLUMNS, *design.features, *extra_columns])
    return design._replace(
        rows=design.rows.filter("split IS NOT NULL").selectExpr(*columns)
    )


def build_model_input(
    tables: Tables, season: Season, features: Sequence[str] = FEATURES
) -> DataFrame:
    return build_design_matrix(tables, season, features).rows


def materialize_by_split(df: DataFrame) -> DataFrame:
    """Materialize ``df`` partitioned by split, so downstream steps read only the splits and columns they need."""
    return materialize_as_table(df, "split")


def report_metrics(
    metrics: DataFrame, output_dir: str, as_of_round: int, tag: str = ""
) -> None:
    """Write the evaluation metrics, one row per model, to ``metrics`` and log them."""
    for row in (
        Snapshot(metrics.sparkSession, output_dir, "metrics", as_of_round)
        .replace(metrics, tag)
        .collect()
    ):
        log.info(
            "%s model on %d eval rows: MSE %s, R² %s",
            row.model,
            row.eval_rows,
            row.mse,
            row.r2,
        )


def model_rows(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Return the points model's input: 30 pre-match features, the label and the split.

    Past rounds include players who played and the upcoming round includes all players, in both cases only if their
    club has a match. Features are computed before this filter, so missed rounds still count towards form.
    """
    feature_exprs = (
        f"{expr} AS {feature}"
        for feature, expr in zip(FEATURES, fill_missing_features())
    )
    return build_model_input(Tables(spark, data_dir), season).selectExpr(
        *_BASE_COLUMNS, *feature_exprs
    )


def _report_correlations(
    summaries: RoundSummaries, season: Season, snapshot: Snapshot
) -> None:
    records = []
    for split, rounds in (("train", season.train_rounds), ("eval", season.eval_rounds)):
        if summary := summaries.over(rounds):
            correlations = dict(zip(summaries.features, summary.correlations()))
            log.info(
                "correlation with points in the %s rounds: %s", split, correlations
            )
            records += [(split, *correlation) for correlation in correlations.items()]
    snapshot.replace(
        small_table(
            snapshot.spark, records, "split STRING, feature STRING, correlation DOUBLE"
        ).coalesce(1)
    )


def forecast_points(
    spark: SparkSession,
    data_dir: str,
    season: Season = SEASON,
    output_dir: str | None = None,
    features: Sequence[str] = FEATURES,
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Fit the points model on the training rounds, and predict the eval rounds and the upcoming round.

    Writes each feature's correlation with points to ``correlations`` and the evaluation metrics to ``metrics``.
    Any club mean in ``features`` is lagged by one round.
    """
    output_dir = output_dir or new_scratch_path(spark, "points")
    design = build_design_matrix(Tables(spark, data_dir), season, features, categorical)
    model_input = materialize_by_split(design.rows)
    summaries = design._replace(rows=model_input).summaries()
    predictions = summaries.fit(season.train_rounds).predict(
        model_input.filter("split != 'train'")
    )
    metrics = predictions.filter("split = 'eval'").selectExpr(
        "'points' AS model", *regression_metric_exprs("predicted", "points")
    )
    correlations_snapshot = Snapshot(
        spark, output_dir, "correlations", season.current_round
    )
    run_concurrently(
        spark,
        lambda: report_metrics(metrics, output_dir, season.current_round),
        lambda: _report_correlations(summaries, season, correlations_snapshot),
    )
    return predictions.select(
        *ATHLETE_ROUND_KEYS, "split", "points", "predicted_raw", "predicted"
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, season: Season = SEASON, tail_percent: int = 10
) -> DataFrame:
    """Compute prediction intervals for the upcoming round from the model's residuals on the eval rounds.

    The bounds are the forecast plus the k-th smallest and k-th largest of the position's n residuals, where k is
    ``tail_percent`` percent of n + 1, rounded down. Ranks are exact. A position with k = 0 has no interval.
    """
    if not 0 <= tail_percent <= 50:
        raise ValueError("each tail holds between 0 and 50 percent of the errors")
    model_input = materialize_by_split(
        build_design_matrix(
            Tables(spark, data_dir), season, FEATURES, (), "position"
        ).rows
    )
    model = RoundSummaries.of(model_input.filter("split = 'train'")).fit(
        season.train_rounds
    )
    # Wrap position in a struct to get a null-safe grouping and join key.
    predictions = model.predict(
        model_input.selectExpr("*", "struct(position) AS peers")
    )
    residuals = (
        predictions.filter("split = 'eval'")
        .selectExpr("peers", "points - predicted_raw AS error")
        .dropna()
    )
    k = f"(group_size + 1) * {tail_percent} DIV 100"
    residual_quantiles = aggregate(
        with_ranks(residuals, "peers", "error"),
        ["peers"],
        "count(*) AS errors",
        f"max(IF(rank = {k} - 1, error, NULL)) AS below",
        f"max(IF(rank = group_size - {k}, error, NULL)) AS above",
    )
    return join_summary(
        predictions.filter("split = 'test'"), residual_quantiles, ["peers"], "left"
    ).selectExpr(
        "athlete_id",
        "position",
        "predicted_raw",
        "zeroifnull(errors) AS errors",
        "predicted_raw + below AS low",
        "predicted_raw + above AS high",
    )


def store_forecast(
    result: Forecast, output_dir: str, as_of_round: int, tag: str = ""
) -> DataFrame:
    """Write a forecast's table, metrics and points model as the round's snapshots, and return the reloaded table."""
    spark = result.table.sparkSession
    log.info("features of the points model: %s", ", ".join(result.model.features))
    table, *_ = run_concurrently(
        spark,
        lambda: Snapshot(spark, output_dir, "forecast", as_of_round).replace(
            result.table, tag
        ),
        lambda: report_metrics(result.metrics, output_dir, as_of_round, tag),
        lambda: Snapshot(spark, output_dir, "forecast_model", as_of_round).replace(
            result.model.to_table(spark), tag
        ),
    )
    return table


def forecast_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
    features: Sequence[str] = FEATURES,
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Build the athlete-by-round table with predicted points, closing price and appreciation for the upcoming round.

    Writes the table to ``forecast`` as that round's snapshot, both models' evaluation metrics to ``metrics``, and the
    points model to ``forecast_model``. A rerun overwrites them.
    """
    design = _build_player_design(
        Tables(spark, data_dir), season, features, categorical
    )
    result = forecast(
        design._replace(rows=materialize_by_split(select_forecast_input(design))),
        season,
    )
    return store_forecast(
        result, output_dir or new_scratch_path(spark, "forecast"), season.current_round
    )


def get_model_snapshot(spark: SparkSession, output_dir: str) -> Snapshot:
    """Return the snapshot that stores a job's points model."""
    return Snapshot(spark, output_dir, "points_model")


def train_and_save(design: DesignMatrix, season: Season, snapshot: Snapshot) -> None:
    """Fit the points model in one pass over the train split, and save it with its features, ranges and categories."""
    snapshot.replace(
        design.summaries("split = 'train'")
        .fit(season.train_rounds)
        .to_table(snapshot.spark)
    )


def points_model_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
    features: Sequence[str] = FEATURES,
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Train, save and reload the points model, and return each term's weight on scaled and unscaled features."""
    snapshot = get_model_snapshot(spark, output_dir or new_scratch_path(spark, "model"))
    train_and_save(
        build_design_matrix(Tables(spark, data_dir), season, features, categorical),
        season,
        snapshot,
    )
    return (
        PointsModel.from_table(snapshot.read())
        .to_table(spark)
        .select("term", "scaled_weight", "weight", "train_rows")
    )


def points_model_metrics(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Evaluate the points model and two naive baselines on the eval rounds, per league and overall (null league)."""
    model_input = materialize_by_split(
        build_model_input(Tables(spark, data_dir), season).filter("split != 'test'")
    )
    model = RoundSummaries.of(model_input.filter("split = 'train'")).fit(
        season.train_rounds
    )
    predictions = model.predict(
        model_input.filter("split = 'eval' AND points IS NOT NULL")
    ).selectExpr(
        "league_id",
        "points",
        """stack(3, 'model', predicted,
                    'points_mean', coalesce(points_mean, 0D),
                    'points_prev', coalesce(points_prev, 0D)) AS (predictor, predicted)""",
    )
    return aggregate_with_total(
        predictions,
        ["predictor"],
        "league_id",
        *regression_metric_exprs("predicted", "points"),
    )


def league_points_models(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Predict each league's eval and upcoming rounds with a points model trained on that league alone."""
    model_input = materialize_by_split(
        build_model_input(Tables(spark, data_dir), season)
    )
    models = fit_per_key(
        model_input.filter("split = 'train'"),
        "league_id",
        fill_missing_features(),
        "points",
        spread_by="athlete_id",
    )
    predictions = with_predictions(
        join_summary(
            model_input.filter("split != 'train'"), models, ["league_id"], "left"
        )
    )
    return predictions.selectExpr(
        *ATHLETE_ROUND_KEYS,
        "league_id",
        "split",
        "coalesce(train_rows, 0) AS train_rows",
        "predicted_raw",
    )


def price_model(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Fit and evaluate a linear regression of price change on points surplus, per league and overall (null league)."""
    tables = Tables(spark, data_dir)
    coaches = tables["athletes"].filter(f"position = '{COACH}'")
    players = with_closing_values(get_latest_stats(tables["round_stats"])).join(
        coaches, "athlete_id", "left_anti"
    )
    in_train = is_in("round_id", season.train_rounds)
    in_eval = is_in("round_id", season.eval_rounds)
    price_changes = materialize(price_moves(players).filter(f"{in_train} OR {in_eval}"))

    fit_exprs = (
        f"count_if({in_train}) AS train_rows",
        f"{fitted_line(season.train_rounds)} AS line",
    )
    league_models = aggregate(price_changes, ["league_id"], *fit_exprs)
    overall_model = price_changes.selectExpr(*fit_exprs)
    holdout = join_summary(price_changes.filter(in_eval), league_models, ["league_id"])
    predictions = holdout.withColumn(
        "overall", overall_model.select("line").scalar()
    ).selectExpr(
        f"""stack(2, league_id, {predicted_change("line", "surplus")},
                     NULL, {predicted_change("overall", "surplus")}) AS (league_id, predicted)""",
        "change",
    )
    # Union the models with the predictions so that a model with no eval rows still appears in the output.
    metrics = aggregate(
        union_by_name([predictions, league_models, overall_model]),
        ["league_id"],
        "max(train_rows) AS train_rows",
        "max(line.slope) AS slope",
        "max(line.intercept) AS intercept",
        *regression_metric_exprs("predicted", "change"),
    )
    return metrics.select(
        "league_id", "train_rows", "eval_rows", "slope", "intercept", "mse", "r2"
    )
