"""Linear model that predicts an athlete's points in a round from pre-match features."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from dugout.functions.names import columns_matching
from dugout.functions.numbers import is_in, tenth
from dugout.functions.once import evaluate_once
from dugout.operators.categories import CategoryEncoder
from dugout.operators.least_squares import (
    LeastSquaresSummary,
    prediction_sql,
    summarize_by_key,
    weights_literal,
)
from dugout.rules import POSITIONS, SCOUT_COLUMNS, Season
from dugout.sources.tables import small_table

DEFAULT_CATEGORIES = CategoryEncoder({"position": tuple(sorted(POSITIONS))})

# Same-round events, closing values and club means are excluded to prevent target leakage.
FEATURE_GROUPS = {
    "points": ("points_prev", "points_mean"),
    "price": ("price_open", "price_open_mean"),
    "venue": ("is_home",),
    "position": tuple(DEFAULT_CATEGORIES.flags()),
    "scouts": tuple(f"{column}_mean" for column in SCOUT_COLUMNS),
}
FEATURES = tuple(feature for group in FEATURE_GROUPS.values() for feature in group)

HAS_FIXTURE = "is_home IS NOT NULL"

MODEL_SCHEMA = """term STRING, scaled_weight DOUBLE, weight DOUBLE, train_rows BIGINT, train_min DOUBLE,
    train_max DOUBLE, flag_of STRING, category STRING"""


def fill_missing_features(features: Sequence[str] = FEATURES) -> list[str]:
    """Return SQL that imputes null features with 0, so new athletes and those who missed a round are still scored."""
    return [f"coalesce({feature}, 0)" for feature in features]


def split_sql(season: Season) -> str:
    """Return SQL for a row's split: the current round is test, and other appearances are train or eval by round."""
    return f"""CASE WHEN round_id = {season.current_round} THEN 'test'
                    WHEN played = 1 AND {is_in("round_id", season.train_rounds)} THEN 'train'
                    WHEN played = 1 AND {is_in("round_id", season.eval_rounds)} THEN 'eval' END"""


def encode(
    player_features: DataFrame,
    season: Season,
    encoder: CategoryEncoder = DEFAULT_CATEGORIES,
) -> DataFrame:
    """Encode venue and categories as 0/1 features and add ``split``, which is null for rows the model doesn't use."""
    split_expr = f"IF({HAS_FIXTURE}, {split_sql(season)}, NULL) AS split"
    df = player_features.selectExpr(
        "* EXCEPT (is_home)", "CAST(is_home AS INT) AS is_home", split_expr
    )
    return encoder.with_flag_columns(df)


class DesignMatrix(NamedTuple):
    """Encoded ``rows``, the feature column names (``features``) and the one-hot encoder (``categories``)."""

    rows: DataFrame
    features: tuple[str, ...]
    categories: CategoryEncoder

    @classmethod
    def of(
        cls,
        players: DataFrame,
        season: Season,
        features: Sequence[str] = FEATURES,
        categorical: Sequence[str] = (),
    ) -> DesignMatrix:
        """Build a design matrix, resolving ``features`` (column names or patterns) against the data.

        Each ``categorical`` column is one-hot encoded with the values seen in any split, replacing any default ones.
        """
        df = encode(players, season, CategoryEncoder({}))
        fitted_encoder = CategoryEncoder.fit(
            df.filter("split IS NOT NULL"), dict.fromkeys(categorical)
        )
        encoder = CategoryEncoder(
            {**DEFAULT_CATEGORIES.by_column, **fitted_encoder.by_column}
        )
        dropped_flags = DEFAULT_CATEGORIES.flags().keys() - encoder.flags().keys()
        df = encoder.with_flag_columns(df)
        selected = [feature for feature in features if feature not in dropped_flags]
        return cls(
            df, columns_matching(df, [*selected, *fitted_encoder.flags()]), encoder
        )

    def summaries(self, split_filter: str = "split != 'test'") -> RoundSummaries:
        return RoundSummaries.of(
            self.rows.filter(split_filter), self.features, self.categories
        )


@dataclass(frozen=True)
class RoundSummaries:
    """Per-round sufficient statistics of the train and eval rows, to fit any set of rounds without another scan."""

    features: tuple[str, ...]
    by_round: Mapping[int, LeastSquaresSummary]
    categories: CategoryEncoder

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str] = FEATURES,
        encoder: CategoryEncoder = DEFAULT_CATEGORIES,
    ) -> RoundSummaries:
        if "points" in features or len(set(features)) < len(features):
            raise ValueError(
                "features must differ from each other and from the label, points"
            )
        by_round = summarize_by_key(
            df.filter("split != 'test'"),
            "round_id",
            fill_missing_features(features),
            "points",
        )
        return cls(tuple(features), by_round, encoder)

    def over(self, rounds: Iterable[int]) -> LeastSquaresSummary | None:
        return LeastSquaresSummary.merged(
            self.by_round.get(round_id) for round_id in rounds
        )

    def fit(
        self, rounds: Iterable[int], only: Collection[str] | None = None
    ) -> PointsModel:
        """Fit a model on ``rounds``, using all summarized features or the subset in ``only``."""
        feature_indices = [
            index
            for index, feature in enumerate(self.features)
            if only is None or feature in only
        ]
        features = tuple(self.features[index] for index in feature_indices)
        summary = self.over(rounds)
        if summary is None or not summary.rows:
            return PointsModel(features, self.categories)
        summary = summary.of_features(feature_indices)
        return PointsModel(
            features,
            self.categories,
            summary.rows,
            summary.fit(),
            summary.low,
            summary.high,
        )


@dataclass(frozen=True)
class PointsModel:
    """Intercept and weights on unscaled features, with their training ranges. An untrained model predicts null.

    Any one-hot feature columns missing from the input are added using ``categories``.
    """

    features: tuple[str, ...]
    categories: CategoryEncoder
    train_rows: int = 0
    weights: np.ndarray | None = None
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        df = self.categories.with_flag_columns(df, self.features)
        return with_predictions(
            df.selectExpr("*", f"{weights_literal(self.weights)} AS weights"),
            self.features,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per term, with its weight on both scaled and unscaled features."""
        terms = ("intercept", *self.features)
        flags = self.categories.flags()
        rows = [(term, None, None, 0, None, None) for term in terms]
        if self.weights is not None:
            intercept = self.weights[0]
            coefficients = self.weights[1:]
            scaled_weights = [
                intercept + coefficients @ self.low,
                *coefficients * (self.high - self.low),
            ]
            counts = [self.train_rows] * len(terms)
            rows = zip(
                terms,
                scaled_weights,
                self.weights,
                counts,
                [None, *self.low],
                [None, *self.high],
            )
        return small_table(
            spark,
            [(*row, *flags.get(row[0], (None, None))) for row in rows],
            MODEL_SCHEMA,
        ).coalesce(1)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> PointsModel:
        """Load a saved model, including the features and categories it was trained on."""
        terms = {row.term: row for row in model_df.collect()}
        intercept, by_column = terms.pop("intercept"), {}
        for flag in (term for term in terms.values() if term.flag_of is not None):
            by_column[flag.flag_of] = (*by_column.get(flag.flag_of, ()), flag.category)
        if not intercept.train_rows:
            return cls(tuple(terms), CategoryEncoder(by_column))
        return cls(
            tuple(terms),
            CategoryEncoder(by_column),
            intercept.train_rows,
            np.array([term.weight for term in (intercept, *terms.values())]),
            np.array([term.train_min for term in terms.values()]),
            np.array([term.train_max for term in terms.values()]),
        )


def with_predictions(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Replace the ``weights`` column with ``predicted_raw`` (in points) and ``predicted`` (rounded to one decimal)."""
    scored = df.selectExpr(
        "* EXCEPT (weights)",
        f"{evaluate_once(prediction_sql(fill_missing_features(features)))} AS predicted_raw",
    )
    return scored.selectExpr("*", f"{tenth('predicted_raw')} AS predicted")


def predict_by_key(
    df: DataFrame, key: str, weights_by_key: Mapping[int, np.ndarray | None]
) -> DataFrame:
    """Score each row with the weights for its value of the SQL expression ``key``."""
    entries = ", ".join(
        f"{value}, {weights_literal(weights)}"
        for value, weights in weights_by_key.items()
    )
    return with_predictions(
        df.selectExpr(
            "*", f"CAST(map({entries}) AS MAP<INT, ARRAY<DOUBLE>>)[{key}] AS weights"
        )
    )
