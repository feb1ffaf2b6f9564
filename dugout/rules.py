"""Game rules and the season calendar."""

from __future__ import annotations

from dataclasses import dataclass

# Position and status labels as they appear in the source data. Quotas follow the order of POSITIONS:
# goalkeepers, centre-backs, full-backs, midfielders, forwards.
POSITIONS = ("Goleiro", "Zagueiro", "Lateral", "Meia", "Atacante")
COACH = "Técnico"
LIKELY = "Provável"
STATUSES = (LIKELY, "Dúvida", "Suspenso", "Lesionado")

# Match event ("scout") codes, each with its own column. Their point values are read from scout_weights.
SCOUT_CODES = tuple("G A SG DP FT DS DE FD FF FS PS PP GC CV CA GS PC FC I PI".split())
SCOUT_COLUMNS = tuple(f"scout_{code.lower()}" for code in SCOUT_CODES)

# Number of defenders -> (centre-backs, full-backs).
DEFENCES = {3: (3, 0), 4: (2, 2), 5: (3, 2)}
STANDARD_FORMATIONS = ("3-4-3", "3-5-2", "4-3-3", "4-4-2", "4-5-1", "5-3-2", "5-4-1")
MAX_QUOTA = 99

# Squad optimization objectives, and defaults for empty request fields.
OBJECTIVES = ("points", "appreciation")
DEFAULT_OBJECTIVE = "appreciation"
DEFAULT_COST = "price_open"
DEFAULT_FORMATION = "4-3-3"
DEFAULT_BUDGET = 137

# The rounds of a full season.
SEASON_ROUNDS = range(1, 39)

# Number of rows in the rolling window used to compute an athlete's form.
FORM_WINDOW_SIZE = 3


@dataclass(frozen=True)
class Season:
    """A season's upcoming round and the past rounds used for model training and evaluation.

    Training starts at round 2 because there is no form history before round 1.
    """

    current_round: int = 12
    train_rounds: range = range(2, 10)
    eval_rounds: range = range(10, 12)

    def __post_init__(self) -> None:
        if set(self.train_rounds) & set(self.eval_rounds):
            raise ValueError("a round cannot both train and evaluate a model")
        if any(
            round_id >= self.current_round
            for round_id in (*self.train_rounds, *self.eval_rounds)
        ):
            raise ValueError("train and eval rounds must lie before the current round")

    @classmethod
    def going_into(cls, current_round: int) -> Season:
        """Build the default split for ``current_round``: evaluate on the last two played rounds, train on earlier ones.

        Early in a season, round 2 is assigned to training before any round is held out.
        """
        first_eval_round = min(max(current_round - 2, 3), current_round)
        return cls(
            current_round,
            range(2, first_eval_round),
            range(first_eval_round, current_round),
        )

    @property
    def last_played(self) -> int:
        return self.current_round - 1

    def backtest_rounds(self) -> dict[int, range]:
        """Map each played round with at least two prior training rounds to its expanding training window."""
        train_start = self.train_rounds.start
        return {
            round_id: range(train_start, round_id)
            for round_id in range(train_start + 2, self.current_round)
        }


SEASON = Season()
