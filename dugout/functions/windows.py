"""Window expressions ordered by round and partitioned by athlete plus any ``within`` keys, such as the competition.

Frames are row-based rather than range-based, so missing rounds are skipped. The input has one row per key, athlete and
round, which bounds every window partition by the length of the season.
"""

from collections.abc import Sequence

from dugout.rules import FORM_WINDOW_SIZE


def _athlete_window_spec(within: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join([*within, 'athlete_id'])} ORDER BY round_id"


def lag_expr(value: str, offset: int = 1, within: Sequence[str] = ()) -> str:
    return f"lag({value}, {offset}) OVER ({_athlete_window_spec(within)})"


def lead_expr(value: str, within: Sequence[str] = ()) -> str:
    return f"lead({value}) OVER ({_athlete_window_spec(within)})"


def prior_mean(
    value: str, window_size: int = FORM_WINDOW_SIZE, within: Sequence[str] = ()
) -> str:
    """Return the rolling mean of the preceding ``window_size`` rows, using only data known before the round."""
    return f"avg({value}) OVER ({_athlete_window_spec(within)} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"


def trailing_mean(
    value: str, window_size: int = FORM_WINDOW_SIZE, within: Sequence[str] = ()
) -> str:
    """Return the rolling mean of the last ``window_size`` rows, including the current row."""
    return f"avg({value}) OVER ({_athlete_window_spec(within)} ROWS BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW)"
