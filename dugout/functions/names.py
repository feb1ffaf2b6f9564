"""Helpers for escaping SQL literals and column names, and for selecting columns by pattern."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame


def text_literal(text: str) -> str:
    """Return a hex-encoded SQL string literal, since data values may contain any character."""
    return f"string(X'{text.encode().hex()}')"


def quoted(column: str) -> str:
    return f"`{column.replace('`', '``')}`"


def make_column_name(prefix: str, value: str, usual: str) -> str:
    """Build a unique column name. Names are case-insensitive, so values not matching ``usual`` get a hex suffix."""
    if re.fullmatch(usual, value):
        return f"{prefix}_{value.lower()}"
    return f"{prefix}_{re.sub('[^a-z0-9]', '', value.lower())}_{value.encode().hex()}"


def columns_matching(df: DataFrame, patterns: Iterable[str]) -> tuple[str, ...]:
    """Return the distinct columns of ``df`` matching ``patterns``, in pattern order and then schema order.

    A pattern is a column name or a regex matched against the full name. A regex may match no columns, but an unknown
    plain name raises ``ValueError``.
    """
    columns, matches = set(df.columns), []
    for pattern in patterns:
        if pattern in columns:
            matches.append(pattern)
        elif pattern.isidentifier():
            raise ValueError(f"there is no column {pattern!r}")
        else:
            matches += df.select(df.colRegex(quoted(pattern))).columns
    return tuple(dict.fromkeys(matches))
