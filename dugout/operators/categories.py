"""One-hot encoding of arbitrary columns, using a category mapping that can be saved and reused on new data."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dugout.functions.names import make_column_name, quoted, text_literal
from dugout.sources.tables import small_table

# Every row gets one flag per category. A column with higher cardinality than this is an id rather than a category.
_MAX_CATEGORIES = 10_000


def one_hot_column_name(column: str, category: str) -> str:
    """Return the one-hot column name for a category, such as ``pos_meia`` or ``is_status_suspenso``."""
    prefix = (
        "pos"
        if column == "position"
        else make_column_name("is", column, usual="[a-z0-9_]+")
    )
    return make_column_name(prefix, category, usual="[A-Z][a-z]*|[0-9]+")


@dataclass(frozen=True)
class CategoryEncoder:
    """A one-hot encoder that holds each column's categories in output order.

    Values are compared exactly as strings, and the empty string is valid. Null and unknown values encode as all zeros.
    """

    by_column: Mapping[str, tuple[str, ...]]

    @classmethod
    def fit(
        cls, df: DataFrame, categories: Mapping[str, Sequence[str] | None]
    ) -> CategoryEncoder:
        """Fit an encoder. Columns whose ``categories`` are None use their distinct values, sorted by code point.

        Scans ``df`` once for all columns. Raises ``ValueError`` if more than ``_MAX_CATEGORIES`` are inferred in total.
        """
        inferred = {
            column: [] for column, explicit in categories.items() if explicit is None
        }
        if inferred:
            stack_args = ", ".join(
                f"{text_literal(column)}, string({quoted(column)})"
                for column in inferred
            )
            distinct_values = (
                df.selectExpr(f"stack({len(inferred)}, {stack_args}) AS (name, value)")
                .dropna()
                .distinct()
            )
            for column, value in (
                distinct_values.orderBy("value").limit(_MAX_CATEGORIES + 1).collect()
            ):
                inferred[column].append(value)
        if sum(map(len, inferred.values())) > _MAX_CATEGORIES:
            raise ValueError(
                f"{list(inferred)} have more than {_MAX_CATEGORIES} values, too many for a flag each"
            )
        return cls(
            {
                column: tuple(dict.fromkeys(inferred.get(column, explicit)))
                for column, explicit in categories.items()
            }
        )

    def flags(self) -> dict[str, tuple[str, str]]:
        """Map each one-hot column name to its source column and category."""
        pairs = (
            (column, category)
            for column, categories in self.by_column.items()
            for category in categories
        )
        return {one_hot_column_name(*pair): pair for pair in pairs}

    def with_flag_columns(
        self, df: DataFrame, subset: Collection[str] | None = None
    ) -> DataFrame:
        """Add the one-hot columns missing from ``df`` as model features, optionally limited to ``subset``."""
        existing_columns = set(df.columns)
        flag_exprs = [
            f"int(string({quoted(column)}) <=> {text_literal(category)}) AS {name}"
            for name, (column, category) in self.flags().items()
            if name not in existing_columns and (subset is None or name in subset)
        ]
        return df.selectExpr("*", *flag_exprs) if flag_exprs else df

    def with_flag_lists(self, df: DataFrame) -> DataFrame:
        """Add a ``<column>_flags`` array for each column, with one 0/1 flag per category."""
        array_exprs = (
            f"""transform(CAST(array({", ".join(map(text_literal, categories))}) AS ARRAY<STRING>),
                          _category -> int(string({quoted(column)}) <=> _category)) AS {quoted(f"{column}_flags")}"""
            for column, categories in self.by_column.items()
        )
        return df.selectExpr("*", *array_exprs)

    def to_table(self, spark: SparkSession) -> DataFrame:
        return small_table(
            spark, self.by_column.items(), "column STRING, categories ARRAY<STRING>"
        ).coalesce(1)

    @classmethod
    def from_table(cls, df: DataFrame) -> CategoryEncoder:
        return cls({column: tuple(categories) for column, categories in df.collect()})
