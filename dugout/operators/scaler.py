"""Min-max scaling of columns by their training range, and the inverse transform."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dugout.functions.names import quoted
from dugout.sources.tables import small_table


class Bounds(NamedTuple):
    """The values mapped to 0 and 1. A zero range is treated as 1, nothing is clipped, and missing bounds give null."""

    low: float | None
    high: float | None

    def scaled(self, expr: str) -> str:
        return (
            "double(NULL)"
            if None in self
            else f"(({expr}) - {self.low!r}D) / {self.high - self.low or 1!r}D"
        )

    def unscaled(self, expr: str) -> str:
        return (
            "double(NULL)"
            if None in self
            else f"({expr}) * {self.high - self.low or 1!r}D + {self.low!r}D"
        )


def _replace_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *(f"{exprs.get(name, quoted(name))} AS {quoted(name)}" for name in df.columns)
    )


@dataclass(frozen=True)
class Scaler:
    """Min-max scaler with per-column ``bounds``. Missing columns are ignored, and those without bounds pass through."""

    bounds: Mapping[str, Bounds]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Compute each column's min and max in a single pass, ignoring nulls."""
        min_max_exprs = (
            f"array(double(min({name})), double(max({name})))"
            for name in map(quoted, columns)
        )
        return cls(
            dict(zip(columns, map(Bounds._make, df.selectExpr(*min_max_exprs).first())))
        )

    def scale(self, df: DataFrame, **overrides: Bounds) -> DataFrame:
        """Scale each column by its bounds in ``overrides``, falling back to the fitted bounds."""
        return _replace_columns(
            df,
            {
                name: bounds.scaled(quoted(name))
                for name, bounds in {**self.bounds, **overrides}.items()
            },
        )

    def unscale(self, df: DataFrame, **overrides: Bounds) -> DataFrame:
        """Invert ``scale`` using each column's bounds in ``overrides``, falling back to the fitted bounds."""
        return _replace_columns(
            df,
            {
                name: bounds.unscaled(quoted(name))
                for name, bounds in {**self.bounds, **overrides}.items()
            },
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(column, *bounds) for column, bounds in self.bounds.items()]
        return small_table(
            spark, rows, "column STRING, low DOUBLE, high DOUBLE"
        ).coalesce(1)

    @classmethod
    def from_table(cls, bounds_df: DataFrame) -> Scaler:
        return cls(
            {column: Bounds(low, high) for column, low, high in bounds_df.collect()}
        )
