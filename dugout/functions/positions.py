"""Position and status predicates, and per-position quotas for formations."""

import re
from collections.abc import Sequence

from dugout.rules import COACH, DEFENCES, LIKELY, POSITIONS, STANDARD_FORMATIONS

# A null position satisfies the first predicate but not the second.
NOT_A_COACH = f"position IS DISTINCT FROM '{COACH}'"
HAS_PLAYING_POSITION = f"position != '{COACH}'"
IS_LIKELY = f"status <=> '{LIKELY}'"

# Index of the row's position in a quota array; null for positions not used in any formation.
SLOT = (
    "CASE position "
    + " ".join(f"WHEN '{name}' THEN {slot}" for slot, name in enumerate(POSITIONS))
    + " END"
)

_FORMATION = " *([0-9]{1,2}) *- *([0-9]{1,2}) *- *([0-9]{1,2}) *"


def parse_formation(formation: str) -> str:
    """Parse a defenders-midfielders-forwards string into an array of three integers, or null if it is malformed."""
    return rf"IF({formation} RLIKE r'\A{_FORMATION}\z', try_cast(split({formation}, '-') AS ARRAY<INT>), NULL)"


def quotas(parsed_formation: str) -> str:
    """Return the per-position quotas for a parsed formation, or null if its defender count is invalid."""
    cases = " ".join(
        f"WHEN {size} THEN array(1, {centre}, {wide})"
        for size, (centre, wide) in DEFENCES.items()
    )
    return f"concat(CASE {parsed_formation}[0] {cases} END, slice({parsed_formation}, 2, 2))"


def head_counts(formation: str) -> tuple[int, ...]:
    """Validate a literal formation string and return its per-position quotas."""
    match = re.fullmatch(_FORMATION, formation)
    if not match or int(match[1]) not in DEFENCES:
        raise ValueError(
            f"{formation!r} is not defenders-midfielders-forwards with 3, 4 or 5 defenders"
        )
    return (1, *DEFENCES[int(match[1])], int(match[2]), int(match[3]))


def counts_array(counts: Sequence[int]) -> str:
    return f"array({', '.join(map(str, counts))})"


# Maximum number of athletes per position across the standard formations.
DEFAULT_DEPTHS = tuple(map(max, zip(*map(head_counts, STANDARD_FORMATIONS))))
