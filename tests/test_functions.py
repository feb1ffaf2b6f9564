"""Edge-case tests for column expressions."""

import pytest

from dugout.functions.json_values import variant_to_integer
from dugout.functions.numbers import fixed_point, number, rounded, tenth, threshold
from dugout.functions.positions import parse_formation, quotas
from dugout.sources.tables import small_table

CASES = {
    "threshold": (
        threshold("x"),
        "STRING",
        {
            "-": 0.0,
            " -2.5 ": -2.5,
            "1e2": 100.0,
            **dict.fromkeys(["3,5", "", "NaN", "3d", "1e999", "--", None]),
        },
    ),
    "number": (
        number("x"),
        "STRING",
        {"1e100": 1e100, "-1.5E+308": -1.5e308, "1e-400": 0.0, "-1e309": None},
    ),
    "whole number": (
        variant_to_integer("x"),
        "STRING",
        {
            "7.0": 7,
            "1.2345678E7": 12345678,
            f"{2**63 - 1}": 2**63 - 1,
            **dict.fromkeys(["7.5", "1e19", "7d", None]),
        },
    ),
    "tenth": (
        tenth("x"),
        "DOUBLE",
        {0.25: 0.2, 0.35: 0.4, 0.8500000000000001: 0.8, -0.04: 0.0, None: None},
    ),
    "rounded": (
        rounded("x", 2),
        "DOUBLE",
        {1.005: 1.01, -0.125: -0.13, -0.001: 0.0, 1e20: 1e20, None: None},
    ),
    "fixed point": (
        fixed_point("x"),
        "DOUBLE",
        {0.29: 29, 1.005: 101, -1.15: -115, 5e11: 5 * 10**13, None: None},
    ),
    "quotas": (
        quotas(parse_formation("x")),
        "STRING",
        {
            "3-5-2": [1, 3, 0, 5, 2],
            " 04 - 10 -0": [1, 2, 2, 10, 0],
            **dict.fromkeys(
                [
                    "6-3-1",
                    "4-2-3-1",
                    "4–3–3",
                    "4-3-",
                    "4-100-3",
                    "\t4-3-3",
                    "4-3-3\n",
                    None,
                ]
            ),
        },
    ),
}


@pytest.mark.parametrize(("expression", "kind", "expected"), CASES.values(), ids=CASES)
def test_expression(spark, expression, kind, expected):
    input_df = small_table(spark, [(value,) for value in expected], f"x {kind}")
    # Compare reprs to distinguish 0.0 from -0.0.
    assert repr(dict(input_df.selectExpr("x", expression).collect())) == repr(expected)
