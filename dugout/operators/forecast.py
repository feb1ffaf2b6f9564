"""Forecasts of points, closing price and appreciation for the upcoming round, from the points and price models."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from dugout.functions.errors import regression_metric_exprs
from dugout.functions.numbers import is_in, rounded
from dugout.operators.points_model import DesignMatrix, PointsModel
from dugout.operators.price_model import fit_lines, predicted_change, price_moves
from dugout.operators.relational import union_by_name
from dugout.rules import Season
from dugout.session import run_concurrently

_DESCRIPTION_COLUMNS = (
    "athlete_id",
    "round_id",
    "league_id",
    "nickname",
    "club",
    "position",
    "status",
)
_OUTCOME_COLUMNS = (
    "played",
    "points",
    "price_open",
    "price_close",
    "price_mean",
    "mpv_open",
    "points_surplus",
    "price_change",
)


class Forecast(NamedTuple):
    """The ``table`` used for squad selection, both models' ``metrics`` on the eval rounds, and the points model."""

    table: DataFrame
    metrics: DataFrame
    model: PointsModel


def select_forecast_input(design: DesignMatrix) -> DataFrame:
    """Select the columns that ``forecast`` needs. Store them as Parquet, since it scans several different subsets."""
    return design.rows.selectExpr(
        *dict.fromkeys(
            [*_DESCRIPTION_COLUMNS, *_OUTCOME_COLUMNS, "split", *design.features]
        )
    )


def forecast(
    design: DesignMatrix, season: Season, carry: Sequence[str] = ()
) -> Forecast:
    """Fit the points and price models and fill in predictions for the current round. Past rounds keep their actuals.

    Columns listed in ``carry`` are passed through from the design matrix to the output table.
    """
    df = design.rows
    price_changes = price_moves(design.rows)
    points_model, price_models = run_concurrently(
        df.sparkSession,
        lambda: design.summaries("split = 'train'").fit(season.train_rounds),
        lambda: fit_lines(price_changes, {season.current_round: season.train_rounds}),
    )
    price_model_sql = price_models[season.current_round].literal()

    is_current = f"round_id = {season.current_round}"
    predictions = points_model.predict(df.filter("split = 'test'"))
    with_points = union_by_name(
        [df.filter("split IS DISTINCT FROM 'test'"), predictions]
    ).selectExpr("* EXCEPT (points)", f"IF({is_current}, predicted, points) AS points")
    table = with_points.selectExpr(
        *_DESCRIPTION_COLUMNS,
        *carry,
        "points",
        "price_open",
        f"IF({is_current}, price_open + {predicted_change(price_model_sql, 'points - mpv_open')}, price_close) AS price_close",
        "price_mean",
    ).selectExpr("*", f"{rounded('price_close - price_mean', 6)} AS appreciation")

    points_metrics = points_model.predict(df.filter("split = 'eval'")).selectExpr(
        "'points' AS model", *regression_metric_exprs("predicted", "points")
    )
    price_metrics = price_changes.filter(
        is_in("round_id", season.eval_rounds)
    ).selectExpr(
        "'price' AS model",
        *regression_metric_exprs(
            predicted_change(price_model_sql, "surplus"), "change"
        ),
    )
    return Forecast(table, points_metrics.unionByName(price_metrics), points_model)
