"""Dedicated columns for event codes that appear in the data but not in the scoring rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dugout.functions.names import make_column_name, text_literal
from dugout.operators.stats import with_form

# Each code adds columns to the same table, and Spark cannot plan queries on a table much wider than this limit allows.
_MAX_CODES = 10_000


def unknown_codes(stats: DataFrame, scout_weights: DataFrame) -> list[str]:
    """Return the sorted ``scouts`` keys missing from the scoring rules. Raises if there are more than ``_MAX_CODES``."""
    observed_codes = stats.selectExpr("explode(map_keys(scouts)) AS code").distinct()
    unmatched = (
        observed_codes.join(scout_weights, "code", "left_anti")
        .orderBy("code")
        .limit(_MAX_CODES + 1)
        .collect()
    )
    if len(unmatched) > _MAX_CODES:
        raise ValueError(
            f"more than {_MAX_CODES} unknown event codes cannot each have columns"
        )
    return [code for (code,) in unmatched]


def extra_column(code: str) -> str:
    """Return the column name for an unknown event code."""
    return make_column_name("extra", code, usual="[A-Z0-9]+")


def with_extra_counts(
    stats: DataFrame,
    codes: Sequence[str],
    current_round: int,
    partition_keys: Sequence[str] = (),
) -> DataFrame:
    """Add each code's raw count (null for unplayed rounds) and its rolling mean over the previous three stats rows."""
    count_exprs = (
        f"IF(round_id < {current_round}, coalesce(scouts[{text_literal(code)}], 0D), NULL) AS {extra_column(code)}"
        for code in codes
    )
    return with_form(
        stats.selectExpr("*", *count_exprs),
        [extra_column(code) for code in codes],
        partition_keys,
    )


def unpivot_codes(
    df: DataFrame, keep: Sequence[str], codes: Sequence[str], *suffixes: str
) -> DataFrame:
    """Unpivot each code's columns into a row with ``code``, ``events`` and one ``events<suffix>`` per suffix."""
    suffixes = ("", *suffixes)
    fields = ", ".join(f"events{suffix}: DOUBLE" for suffix in suffixes)
    rows = (
        ", ".join(
            [text_literal(code), *(extra_column(code) + suffix for suffix in suffixes)]
        )
        for code in codes
    )
    struct_type = f"STRUCT<code: STRING, {fields}>"
    structs = ", ".join(f"CAST(struct({row}) AS {struct_type})" for row in rows)
    return df.selectExpr(
        *keep, f"inline(CAST(array({structs}) AS ARRAY<{struct_type}>))"
    )
