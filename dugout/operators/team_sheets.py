"""Select each league's squads from a forecast for any objective and cost, and format squads as team sheets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from dugout.functions.numbers import fixed_point, rounded, format_two_decimals
from dugout.functions.positions import IS_LIKELY, SLOT, head_counts
from dugout.operators import selection
from dugout.operators.shortlist import build_shortlist

SQUAD_KEYS = ["league_id", "objective", "cost_column"]


def members(squads: DataFrame) -> DataFrame:
    """Explode ``starter_ids`` and ``bench_ids`` into one row per member, with ``role`` and ``athlete_id``."""
    roles_expr = (
        "stack(2, 'starter', starter_ids, 'bench', bench_ids) AS (role, athlete_ids)"
    )
    return squads.selectExpr(
        "* EXCEPT (starter_ids, bench_ids)", roles_expr
    ).selectExpr("* EXCEPT (athlete_ids)", "explode(athlete_ids) AS athlete_id")


def format_numbered_lines(
    squad_members: DataFrame,
    squad_keys: Sequence[str],
    price_expr: str,
    rounding: str = "round",
) -> DataFrame:
    """Add ``line_no`` and ``line`` to starter and bench rows, and append a row with role 'total' to each squad.

    Requires each member's nickname, club, position, ``price_expr``, points, appreciation and squad ``total_cost``.
    """
    window_sql = f"OVER (PARTITION BY {', '.join(squad_keys)} ORDER BY role DESC, position, athlete_id)"
    numbered = squad_members.selectExpr(
        "*",
        f"row_number() {window_sql} AS place",
        f"lead(athlete_id) {window_sql} IS NULL AS is_last",
    )
    price_expr, points_expr, appreciation_expr, cost_expr = (
        format_two_decimals(expr, rounding)
        for expr in (price_expr, "points", "appreciation", "total_cost")
    )
    athlete_line_expr = f"""concat('- ', coalesce(nickname, ''), ' (', coalesce(club, ''), ') – C$', {price_expr},
                              ' - ', {points_expr}, ' pontos (C$', {appreciation_expr}, ')')"""
    athlete_columns = ("position", "athlete_id", "nickname", "club")
    return numbered.selectExpr(
        "*", "explode(IF(is_last, array(false, true), array(false))) AS closes"
    ).selectExpr(
        f"* EXCEPT (place, is_last, closes, role, {', '.join(athlete_columns)})",
        "place + int(closes) AS line_no",
        "IF(closes, 'total', role) AS role",
        *(f"IF(closes, NULL, {column}) AS {column}" for column in athlete_columns),
        f"IF(closes, concat('# TOTAL: C$', {cost_expr}), {athlete_line_expr}) AS line",
    )


@dataclass(frozen=True)
class LeaguePools:
    """Pools of likely starters in a ``forecast``, one per league and entry in ``choices``.

    A choice names two numeric columns: the objective, scaled to thousandths, and the cost, scaled to hundredths. An
    athlete is eligible for a choice if both values are non-null and the cost is non-negative.
    """

    forecast: DataFrame
    current_round: int
    choices: Sequence[tuple[str, str]]

    def __post_init__(self) -> None:
        numeric_columns = {
            field.name
            for field in self.forecast.schema
            if isinstance(field.dataType, NumericType)
        }
        if not self.choices or any(
            len(choice) != 2 or not numeric_columns.issuperset(choice)
            for choice in self.choices
        ):
            raise ValueError(
                f"choose pairs of an objective and a cost among {sorted(numeric_columns)}, not {self.choices}"
            )

    def squads(self, leagues: DataFrame, formation: str, budget: float) -> DataFrame:
        """Return the status, optimal starters, bench and totals for each league in ``leagues`` and each choice.

        A starter selected on another column whose predicted points or appreciation is null adds 0 to that total.
        """
        offers = self._offers()
        quotas = head_counts(formation)
        rounded_offers = offers.selectExpr(
            "* EXCEPT (appreciation)", f"{rounded('appreciation', 3)} AS appreciation"
        )
        shortlist = build_shortlist(
            rounded_offers, SQUAD_KEYS, quotas, carry=["points", "appreciation"]
        )
        best_squads = selection.find_best_squads(shortlist, SQUAD_KEYS, quotas, budget)
        squads = selection.with_bench(best_squads, offers, SQUAD_KEYS)
        requests = leagues.selectExpr(
            "league_id", self._per_choice("'{0}' AS objective, '{1}' AS cost_column")
        )
        return requests.join(squads, SQUAD_KEYS, "left").selectExpr(
            *SQUAD_KEYS,
            "IF(starter_ids IS NULL, 'infeasible', 'ok') AS status",
            "starter_ids",
            "bench_ids",
            "cost / 100 AS total_cost",
            "round(points, 1) AS total_points",
            "round(appreciation, 3) AS total_appreciation",
        )

    def sheets(self, squads: DataFrame) -> DataFrame:
        """Format ``squads`` as team sheet lines with each athlete's value and cost, then the starters' totals."""
        window_sql = f"OVER (PARTITION BY {', '.join(SQUAD_KEYS)})"
        squad_members = members(
            squads.select(*SQUAD_KEYS, "starter_ids", "bench_ids")
        ).join(self._offers(), [*SQUAD_KEYS, "athlete_id"])
        members_with_totals = squad_members.selectExpr(
            "*",
            f"sum(IF(role = 'starter', value, 0)) {window_sql} / 1000 AS total_value",
            f"sum(IF(role = 'starter', cost, 0)) {window_sql} / 100 AS total_cost",
        )
        return format_numbered_lines(
            members_with_totals, SQUAD_KEYS, "cost / 100", rounding="bround"
        ).selectExpr(
            *SQUAD_KEYS,
            *"line_no role position athlete_id nickname club".split(),
            "IF(role = 'total', total_value, value / 1000) AS value",
            "IF(role = 'total', total_cost, cost / 100) AS cost",
            "line",
        )

    def _per_choice(self, template: str) -> str:
        """Build SQL for one row per distinct choice, where {0} in ``template`` is the objective and {1} the cost."""
        distinct_choices = dict.fromkeys(map(tuple, self.choices))
        return f"inline(array({', '.join(f'struct({template.format(*choice)})' for choice in distinct_choices)}))"

    def _offers(self) -> DataFrame:
        likely_starters = self.forecast.filter(
            f"round_id = {self.current_round} AND {IS_LIKELY}"
        ).selectExpr(
            *"league_id athlete_id position nickname club points appreciation".split(),
            self._per_choice(
                "'{0}' AS objective, '{1}' AS cost_column, double({0}) AS worth, double({1}) AS price"
            ),
        )
        return likely_starters.filter("worth IS NOT NULL AND price >= 0").selectExpr(
            "*",
            f"{SLOT} AS slot",
            f"{fixed_point('price')} AS cost",
            f"{fixed_point('worth', 3)} AS value",
        )
