"""SQL expressions for parsing, rounding and formatting numbers."""

from collections.abc import Iterable

# A cast alone would also accept 'NaN', 'Infinity' and '3d'.
_DECIMAL_PATTERN = "^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$"

# Doubles represent all integers exactly up to this limit. Squads have fewer than 256 members, so totals fit in 64 bits.
MAX_AMOUNT = 2**53
UNLIMITED_BUDGET = 256 * MAX_AMOUNT


def number(text: str) -> str:
    """Parse ``text`` as a finite double, returning null if it is invalid."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"IF({text} RLIKE '{_DECIMAL_PATTERN}' AND abs({value}) < double('inf'), {value}, NULL)"


def double_literal(value: float | None) -> str:
    return "CAST(NULL AS DOUBLE)" if value is None else f"{value!r}D"


def threshold(text: str) -> str:
    """Parse the score above which a price rises (mpv). The source data encodes 0 as a dash."""
    return f"IF({text} = '-', 0D, {number(text)})"


def tenth(value: str) -> str:
    """Round half to even at one decimal, the precision of forecasts. Adding zero normalises -0.0 to 0.0."""
    return f"(rint(({value}) * 10) / 10 + 0D)"


def _scale_and_round(value: str, decimals: int) -> str:
    # The epsilon rounds ties away from zero, including values like 1.005 whose double representation is slightly low.
    return f"rint(({value}) * {10**decimals} + signum({value}) * 1e-7)"


def rounded(value: str, decimals: int) -> str:
    """Round half away from zero like Spark's ``round``, but without converting each value to a decimal string."""
    return f"({_scale_and_round(value, decimals)} / {10**decimals} + 0D)"


def fixed_point(value: str, decimals: int = 2) -> str:
    """Convert ``value`` to a fixed-point integer with scale ``decimals``, for exact addition and comparison.

    A value too large to represent exactly raises an error.
    """
    scaled = _scale_and_round(value, decimals)
    overflow_error = f"raise_error(concat('the amount ', string({value}), ' is too large to be added exactly'))"
    return (
        f"IF(abs({scaled}) > {MAX_AMOUNT}D, {overflow_error}, CAST({scaled} AS BIGINT))"
    )


def budget_to_fixed_point(budget: str) -> str:
    """Convert a non-null ``budget`` to hundredths. Budgets beyond any squad's cost are equivalent and are clamped."""
    return f"bigint(greatest(least({_scale_and_round(budget, 2)}, {UNLIMITED_BUDGET}D), -{UNLIMITED_BUDGET}D))"


def format_two_decimals(value: str, rounding: str = "round") -> str:
    """Format ``value`` with two decimals, avoiding negative zero. Null becomes an empty string.

    ``rounding`` names the SQL function: ``round`` for half away from zero, or ``bround`` for half to even.
    """
    return (
        f"IF({value} IS NULL, '', format_string('%.2f', {rounding}({value}, 2) + 0D))"
    )


def is_in(value: str, choices: Iterable[int]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(map(str, choices))
    return f"{value} IN ({in_list})" if in_list else "false"
