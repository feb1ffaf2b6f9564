"""Weekly pipeline: raw feeds to features, a forecast, and each league's recommended squad and team sheet."""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dugout.functions.positions import head_counts
from dugout.operators import market
from dugout.operators.fixtures import CLUB_ROUND_KEYS
from dugout.operators.forecast import forecast
from dugout.operators.points_model import (
    FEATURE_GROUPS,
    FEATURES,
    DesignMatrix,
    PointsModel,
    encode,
)
from dugout.operators.relational import join_summary
from dugout.operators.team_sheets import SQUAD_KEYS, LeaguePools, members
from dugout.plans.feeds import build_features_from_feeds
from dugout.plans.forecasts import forecast_table, store_forecast
from dugout.rules import (
    DEFAULT_BUDGET,
    DEFAULT_COST,
    DEFAULT_FORMATION,
    DEFAULT_OBJECTIVE,
    SEASON,
    Season,
)
from dugout.session import run_concurrently
from dugout.sources.intake import Intake
from dugout.sources.payloads import HISTORY, MARKET, MATCH
from dugout.sources.scratch import materialize, new_scratch_path
from dugout.sources.snapshots import Snapshot
from dugout.sources.tables import Tables

log = logging.getLogger(__name__)

# Default (objective, cost column) pairs to build team sheets for.
DEFAULT_CHOICES = (
    ("appreciation", "price_open"),
    ("appreciation", "price_close"),
    ("points", "price_open"),
    ("points_mean", "price_open"),
)

# Data-driven feature set: includes every event code that has a column, even codes missing from the scoring rules.
ALL_EVENT_FEATURES = (
    *FEATURE_GROUPS["points"],
    *FEATURE_GROUPS["price"],
    *FEATURE_GROUPS["venue"],
    "(scout|extra)_.+_mean",
)

# Extra columns stored with the forecast for use in squad selection.
_FORM_COLUMNS = ("points_prev", "points_mean", "price_open_mean", "mpv_open")

_CLUB_MEAN_PATTERN = re.compile("(points|price|mpv|scout_.+|extra_.+)_club")


def _lag_club_means(players: DataFrame, features: Sequence[str]) -> DataFrame:
    """Lag the club means in ``features`` by one round, since same-round means would leak the target."""
    if not (
        club_features := [
            feature for feature in features if _CLUB_MEAN_PATTERN.fullmatch(feature)
        ]
    ):
        return players
    lagged_means = players.selectExpr(
        "club_id", "round_id + 1 AS round_id", *club_features
    ).distinct()
    return join_summary(
        players.drop(*club_features), lagged_means, CLUB_ROUND_KEYS, "left"
    )


@dataclass(frozen=True)
class WeeklyRun:
    """A resumable pipeline whose stages exchange data through current-round snapshots under ``output_dir``.

    Each stage tags its snapshots with its settings and input version, and is complete only while those tags match.
    An interrupted run therefore resumes where it stopped, and rerunning a stage invalidates the downstream stages.

    ``features`` lists column names or regex patterns from the feature snapshot, and each value of a ``categorical``
    column adds one feature. The snapshot includes columns for ``extra_codes`` and, with ``discover_codes``, for every
    event code missing from the rules.
    """

    tables: Tables
    output_dir: str
    season: Season = SEASON
    formation: str = DEFAULT_FORMATION
    budget: float = DEFAULT_BUDGET
    features: Sequence[str] = FEATURES
    categorical: Sequence[str] = ()
    extra_codes: Sequence[str] = ()
    discover_codes: bool = False

    def run(
        self,
        refresh: bool = False,
        choice: tuple[str, str] = (DEFAULT_OBJECTIVE, DEFAULT_COST),
    ) -> DataFrame:
        """Run the incomplete stages, or all stages if ``refresh`` is set, and return the squads."""
        squad_params = head_counts(self.formation), round(self.budget * 100), *choice
        self.run_to_forecast(refresh)

        def build_squads(tag: str) -> None:
            self.store_squads(
                self.snapshot("forecast").read(), self.leagues(), choice, tag
            )

        self._stage(
            build_squads,
            ["league_squads", "squad_sheets"],
            f"{self.snapshot('forecast').version()} {squad_params}",
        )
        return self.snapshot("league_squads").read()

    def run_to_forecast(self, refresh: bool) -> None:
        self._stage(self.sort_payloads, ["payloads"], "feeds", refresh)
        feature_inputs = (
            self.snapshot("payloads").version(),
            list(self.extra_codes),
            self.discover_codes,
        )
        self._stage(self.build_features, ["roster", "features"], str(feature_inputs))
        model_inputs = (
            self.snapshot("features").version(),
            self.season,
            list(self.features),
            list(self.categorical),
        )
        self._stage(
            self.build_forecast,
            ["metrics", "forecast_model", "forecast"],
            str(model_inputs),
        )

    @property
    def intake(self) -> Intake:
        return Intake(self.snapshot("payloads"))

    def snapshot(self, name: str) -> Snapshot:
        return Snapshot(
            self.tables.spark, self.output_dir, name, self.season.current_round
        )

    def leagues(self) -> DataFrame:
        return self.snapshot("roster").read().select("league_id").distinct()

    def sort_payloads(self, tag: str) -> None:
        self.intake.sort_out(self.tables, newest_only=True, tag=tag)

    def build_features(self, tag: str) -> None:
        markets, histories, matches = map(
            self.intake.accepted, (MARKET, HISTORY, MATCH)
        )
        roster = self.snapshot("roster").replace(market.roster(markets), tag)
        features_df, _ = build_features_from_feeds(
            self.tables,
            roster,
            histories,
            matches,
            self.season,
            self.extra_codes,
            self.discover_codes,
        )
        self.snapshot("features").replace(features_df, tag)

    def build_forecast(self, tag: str) -> None:
        design = DesignMatrix.of(
            self._players(), self.season, self.features, self.categorical
        )
        design = design._replace(rows=_lag_club_means(design.rows, design.features))
        store_forecast(
            forecast(design, self.season, carry=_FORM_COLUMNS),
            self.output_dir,
            self.season.current_round,
            tag,
        )

    def predictions(self) -> DataFrame:
        """Score the eval and test rows of the feature snapshot with the stored model."""
        model = PointsModel.from_table(self.snapshot("forecast_model").read())
        features_df = _lag_club_means(
            encode(self._players(), self.season, model.categories), model.features
        )
        return model.predict(features_df.filter("split != 'train'"))

    def store_squads(
        self,
        forecast_df: DataFrame,
        leagues: DataFrame,
        choice: tuple[str, str],
        tag: str = "",
    ) -> DataFrame:
        """Write each league's squad and team sheet for one (objective, cost column) pair. Return the stored squads."""
        pools = LeaguePools(forecast_df, self.season.current_round, [choice])
        squads = pools.squads(leagues, self.formation, self.budget).drop(
            "objective", "cost_column"
        )
        stored_squads = self.snapshot("league_squads").replace(squads, tag)
        labeled_squads = stored_squads.selectExpr(
            "*", f"'{choice[0]}' AS objective", f"'{choice[1]}' AS cost_column"
        )
        self.snapshot("squad_sheets").replace(pools.sheets(labeled_squads), tag)
        return stored_squads

    def store_team_sheets(self, choices: Sequence[tuple[str, str]]) -> DataFrame:
        """Write team sheets for all ``choices``, record infeasible ones separately, and return the stored sheets."""
        pools = LeaguePools(
            self.snapshot("forecast").read(), self.season.current_round, choices
        )
        squads = materialize(pools.squads(self.leagues(), self.formation, self.budget))
        sheets, _ = run_concurrently(
            self.tables.spark,
            lambda: self.snapshot("team_sheets").replace(pools.sheets(squads)),
            lambda: self.snapshot("infeasible").replace(
                squads.filter("status != 'ok'").select(SQUAD_KEYS)
            ),
        )
        return sheets

    def _players(self) -> DataFrame:
        return self.snapshot("features").read().filter("athlete_id IS NOT NULL")

    def _stage(
        self,
        build: Callable[[str], None],
        outputs: Sequence[str],
        tag: str,
        refresh: bool = False,
    ) -> None:
        if not refresh and all(self.snapshot(name).version(tag) for name in outputs):
            log.info("keeping the finished snapshots of %s", ", ".join(outputs))
        else:
            build(tag)


def payloads_to_squads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
    formation: str = DEFAULT_FORMATION,
    budget: float = DEFAULT_BUDGET,
    refresh: bool = False,
    objective: str = DEFAULT_OBJECTIVE,
    cost_column: str = DEFAULT_COST,
    features: Sequence[str] = FEATURES,
    categorical: Sequence[str] = (),
    extra_codes: Sequence[str] = (),
    discover_codes: bool = False,
) -> DataFrame:
    """Run the weekly pipeline from raw JSON to each league's best squad, by default maximizing predicted appreciation.

    Each payload is validated once. The latest valid payloads and all rejected ones are written to ``payloads``, both
    models' error metrics to ``metrics``, and human-readable squads to ``squad_sheets``. A rerun with the same
    ``output_dir`` skips completed stages, unless ``refresh`` forces it to reload the feeds.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "weekly")
    run = WeeklyRun(
        tables,
        output_dir,
        season,
        formation,
        budget,
        features,
        categorical,
        extra_codes,
        discover_codes,
    )
    return run.run(refresh, (objective, cost_column))


def discovered_features_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
    resume: bool = False,
) -> DataFrame:
    """Run the weekly pipeline with feature discovery, so the model uses every event code and position in the data.

    Returns the prediction for each eval and test row, with a ``role`` for athletes selected for their league's squad.
    The features used are logged and written to ``forecast_model`` with their weights. A rerun replaces all snapshots,
    unless ``resume`` is set to reuse the completed ones.
    """
    tables = Tables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "discovered")
    run = WeeklyRun(
        tables,
        output_dir,
        season,
        features=ALL_EVENT_FEATURES,
        categorical=["position"],
        discover_codes=True,
    )
    squad_members = members(run.run(not resume)).selectExpr(
        "athlete_id", f"{season.current_round} AS round_id", "role"
    )
    predictions = run.predictions().select(
        "athlete_id", "round_id", "league_id", "split", "points", "predicted_raw"
    )
    return predictions.join(squad_members, ["athlete_id", "round_id"], "left")


def weekly_team_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
    formation: str = DEFAULT_FORMATION,
    budget: float = DEFAULT_BUDGET,
    choices: Sequence[tuple[str, str]] = DEFAULT_CHOICES,
    resume: bool = False,
) -> DataFrame:
    """Build each league's human-readable team sheets from raw JSON, one per (objective, cost column) pair.

    Any numeric column of the stored forecast can be the objective or the cost. Sheets are written to ``team_sheets``,
    and leagues and pairs with no feasible squad to ``infeasible``. With ``resume``, a completed forecast is reused.
    """
    output_dir = output_dir or new_scratch_path(spark, "team-sheets")
    run = WeeklyRun(Tables(spark, data_dir), output_dir, season, formation, budget)
    run.run_to_forecast(refresh=not resume)
    return run.store_team_sheets(choices)


def forecast_squads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
    formation: str = DEFAULT_FORMATION,
    budget: float = DEFAULT_BUDGET,
    objective: str = DEFAULT_OBJECTIVE,
    cost_column: str = DEFAULT_COST,
) -> DataFrame:
    """Select a recommended squad from the stored forecast for each league delivered as flat tables.

    The squads are written to ``league_squads`` and, enriched with names, clubs and prices, to ``squad_sheets``.
    """
    output_dir = output_dir or new_scratch_path(spark, "forecast-squads")
    forecast_df = forecast_table(spark, data_dir, output_dir, season)
    run = WeeklyRun(Tables(spark, data_dir), output_dir, season, formation, budget)
    return run.store_squads(
        forecast_df,
        forecast_df.select("league_id").distinct(),
        (objective, cost_column),
    )
