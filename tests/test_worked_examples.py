"""Test query results against hand-calculated values for a small synthetic season."""

from math import sqrt

import pytest

from dugout.catalog import get_all_queries
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_candidate,
    make_history_round,
    listing,
    make_market_payload,
    payload,
    report,
    make_scenario,
    values,
    write_tables,
)

_ = None

# (athlete_id, round_id, status, played, points, price_open, mpv, scouts). Athlete 6 is missing from ATHLETES.
ROUND_STATS = [
    (1, 1, "Provável", 1, 8, 10, "-", {"G": 1}),
    (1, 2, "Dúvida", 0, _, 12, "3,5", _),
    (1, 4, "Provável", 1, 2, _, "2", {"g": 3, "A": _, "CA": 1}),
    (1, 9, "Provável", 1, 8, 9, "4", {"A": 1, "G": 0}),
    (1, 12, "Provável", _, _, 12, "1", {"G": 5}),
    (2, 1, "Provável", 0, 0, 4, "1", {}),
    (2, 2, "provável", 1, 3, 6, "", _),
    (3, 1, "Provável", 1, -1, 5, "2", {"A": 1}),
    (3, 2, _, 1, _, 4.5, _, _),
    (4, 1, "Provável", 1, 50, 7, _, _),
    (5, 1, "Dúvida", 1, 0, _, _, _),
    (6, 1, "Dúvida", 0, 0, 3, _, _),
]
ATHLETES = [
    (1, 10, "Meia"),
    (2, 10, _),
    (3, 20, "Atacante"),
    (4, 10, "Técnico"),
    (5, _, "Meia"),
    (7, 40, "Goleiro"),
]

# (round_id, home_club_id, away_club_id). Match IDs are assigned sequentially from 1.
MATCHES = [
    (1, 20, 10),
    (1, 10, 30),
    (2, 20, 10),
    (4, _, 10),
    (9, 30, 10),
    (13, 10, 20),
    (12, 10, 20),
]

# Position -> list of (athlete_id, price, tip).
CANDIDATES_BY_POSITION = {
    "Goleiro": [(1, 5, 3), (2, 5, 3), (3, 2, 1), (4, 2, 0), (5, 9, 6)],
    "Zagueiro": [(11, 1.1, 2), (12, 1.1, 2), (13, 1.1, 2), (14, 1.1, 2)],
    "Meia": [(21, 4, 1), (22, 6, 4), (23, 3, _), (25, 7, 4)],
    "Atacante": [(31, 0.1, 0), (32, 0.2, 0), (33, 0, 0)],
    "Técnico": [(40, 1, 1)],
}

# Scenario ID -> (formation, budget, manually picked athlete IDs).
MANUAL_PICKS = {
    1: ("3-1-0", 16.3, [1, 11, 12, 13, 21, 21]),
    2: ("3-0-0", 8.3, [2, 11, 12, 13]),
    3: ("3-0-0", 8.29, [2, 11, 12, 13]),
    4: ("3-0-0", _, [1, 11, 12, 13, 40]),
    5: ("3-1-0", _, [3, 23, 24, 50, 99]),
    6: ("9-9-9", _, [5]),
    7: (_, _, []),
    8: ("3-0-0", 9, [4, 11, 12, 13]),
}


def rows_to_dicts(columns: str, rows) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_flat_tables() -> dict:
    stats = rows_to_dicts(
        "athlete_id round_id status played points price_open mpv scouts", ROUND_STATS
    )
    reports = [
        report(**stat, record_id=100 * stat["athlete_id"] + stat["round_id"])
        for stat in stats
    ]
    superseded_reports = [
        report(1, 2, hours=-1, points=99, price_open=99, scouts={"G": 9}),
        report(1, 2, record_id=1, points=77),
        report(1, 12, hours=-1, status="Suspenso", price_open=1),
    ]
    matches = [(match_id, *match) for match_id, match in enumerate(MATCHES, 1)]
    return {
        "round_stats": [*reports, *superseded_reports, *reports[:3]],
        "athletes": [
            {**athlete, "club": "Alfa"}
            for athlete in rows_to_dicts("athlete_id club_id position", ATHLETES)
        ],
        "club_matches": rows_to_dicts(
            "match_id round_id home_club_id away_club_id", matches + matches[1:3]
        ),
        "scout_weights": rows_to_dicts("code weight", [("G", 8), ("A", 5)]),
    }


def make_feed_tables() -> dict:
    def make_history_payload(athlete_id, hours, price, *rounds):
        history_rounds = [
            make_history_round(*round_args, scouts=scouts)
            for *round_args, scouts in rounds
        ]
        return payload(
            {"preco": price, "rodadas": history_rounds}, hours, athlete_id=athlete_id
        )

    def make_clubs(*entries):
        return dict(enumerate(rows_to_dicts("id nome_fantasia", entries)))

    listings = [*map(listing, (1, 2, 3, 5, 6)), listing(4, posicao_id=6)]
    market_payloads = [
        payload(
            make_market_payload(
                [listing(9)], clubes=make_clubs((10, "Antigo"), (_, "No id"))
            ),
            0,
        ),
        payload(
            make_market_payload(
                listings, clubes=make_clubs((10, "Beta"), (10, "Alfa"), (10, _))
            ),
            5,
        ),
        payload({"clubes": make_clubs((10, "Unusable"))}, 9),
    ]
    history_payloads = [
        make_history_payload(1, -50, 1, (1, 7, 10, {"G": 2}), (2, 1, 10, {})),
        make_history_payload(
            1, 1, 2, (1, 7, 10, {"G": 1, "ZZ": "2", "OLD": 0}), (2, "1.0", "10", _)
        ),
        make_history_payload(
            1, 5, 12, (1, 8, 10, {"ZZ": 2, "G": 1}), (3, 2, 11, {"g": _})
        ),
        make_history_payload(2, 4, 6, (1, 0, 4, {"G": 0})),
        make_history_payload(4, 5, 1, (1, 0, 1, {"XX": 1})),
        make_history_payload(6, 8, _),
        *(payload("<html>", hours, athlete_id=3) for hours in (6, 7)),
    ]
    match_payloads = [
        payload({"partidas": [{"clube_casa_id": 10, "clube_visitante_id": 20}]})
    ]
    return {
        "market_payloads": market_payloads * 2,
        "history_payloads": history_payloads * 2,
        "match_payloads": match_payloads,
    }


def make_selection_tables() -> dict:
    candidates = [
        make_candidate(athlete_id, position, *rest)
        for position, rows in CANDIDATES_BY_POSITION.items()
        for athlete_id, *rest in rows
    ]
    candidates += [
        make_candidate(24, "Meia", 1, 9, status="Dúvida"),
        make_candidate(50, "Meia", 1, 9, pool_id=2, round_id=11),
    ]
    scenarios = [
        make_scenario(scenario_id, formation=formation, budget=budget)
        for scenario_id, (formation, budget, athlete_ids) in MANUAL_PICKS.items()
    ]
    picks = [
        (scenario_id, athlete_id, timestamp_at(0))
        for scenario_id, (formation, budget, athlete_ids) in MANUAL_PICKS.items()
        for athlete_id in athlete_ids
    ]
    manual_picks = rows_to_dicts(
        "scenario_id athlete_id picked_at", [*picks, (99, 1, timestamp_at(0))]
    )
    return {
        "candidates": candidates * 2,
        "scenarios": scenarios * 2,
        "manual_picks": manual_picks,
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        **make_flat_tables(),
        **make_feed_tables(),
        **make_selection_tables()
    )


# Query name -> (filter condition, selected columns, expected rows).
EXPECTED = {
    "weighted_scouts": (
        "athlete_id = 1",
        "round_id scout_g scout_a scout_ca",
        [(1, 8, 0, 0), (2, 0, 0, 0), (4, 0, 0, 1), (9, 0, 5, 0), (12, _, _, _)],
    ),
    "open_close_values": (
        "athlete_id <= 2",
        "athlete_id round_id points_prev price_close mpv_open mpv_close points_surplus price_change",
        [
            (1, 1, _, 12, 0, _, 8, 2),
            (1, 2, 8, _, _, 2, _, _),
            (1, 4, _, 9, 2, 4, 0, _),
            (1, 9, 2, 12, 4, 1, 4, 3),
            (1, 12, 8, _, 1, _, _, _),
            (2, 1, _, 6, 1, _, -1, 2),
            (2, 2, 0, _, _, _, _, _),
        ],
    ),
    "prior_form_means": (
        "athlete_id <= 2",
        "athlete_id round_id points_mean scout_g_mean scout_a_mean",
        [
            (1, 1, _, _, _),
            (1, 2, 8, 8, 0),
            (1, 4, 8, 4, 0),
            (1, 9, 5, 8 / 3, 0),
            (1, 12, 5, 0, 5 / 3),
            (2, 1, _, _, _),
            (2, 2, 0, 0, 0),
        ],
    ),
    "trailing_price_means": (
        "athlete_id <= 2",
        "athlete_id round_id price_mean mpv_mean price_open_mean appreciation",
        [
            (1, 1, 12, _, 10, 0),
            (1, 2, 12, 2, 11, _),
            (1, 4, 10.5, 3, 11, -1.5),
            (1, 9, 10.5, 7 / 3, 10.5, 1.5),
            (1, 12, 10.5, 2.5, 10.5, _),
            (2, 1, 6, _, 4, 0),
            (2, 2, 6, _, 5, _),
        ],
    ),
    "athlete_panel": (
        "round_id != 2",
        "athlete_id round_id club_id position points opponent_id is_home",
        [
            (1, 1, 10, "Meia", 8, 30, True),
            (1, 4, 10, "Meia", 2, _, False),
            (1, 9, 10, "Meia", 8, 30, False),
            (1, 12, 10, "Meia", _, 20, True),
            (2, 1, 10, _, 0, 30, True),
            (3, 1, 20, "Atacante", -1, 10, True),
            (5, 1, _, "Meia", 0, _, _),
            (6, 1, _, _, 0, _, _),
            (_, 1, 30, _, _, 10, False),
            (_, 9, 30, _, _, 10, True),
            (_, 12, 20, _, _, 10, False),
        ],
    ),
    "club_round_means": (
        "round_id IN (1, 2, 12)",
        "club_id round_id athletes points_club price_club mpv_club scout_g_club",
        [
            (10, 1, 2, 4, 9, _, 4),
            (10, 2, 2, 3, _, 2, 0),
            (10, 12, 1, _, _, _, _),
            (20, 1, 1, -1, 4.5, _, 0),
            (20, 2, 1, _, _, _, 0),
        ],
    ),
    "points_versus_club": (
        "round_id <= 2",
        "athlete_id round_id points_club points_above_club price_club",
        [
            (1, 1, 4, 4, 9),
            (1, 2, 3, _, _),
            (2, 1, 4, -4, 9),
            (2, 2, 3, 0, _),
            (3, 1, -1, 0, 4.5),
            (3, 2, _, _, _),
        ],
    ),
    "points_reconciliation": (
        "true",
        "record_id scout_total difference unknown_codes",
        [(104, 0, 2, 2), (109, 5, 3, 0), (202, 0, 3, 0), (301, 5, -6, 0)],
    ),
    "fixture_conflicts": (
        "round_id NOT BETWEEN 3 AND 12",
        "club_id round_id issue match_count kept_match_id opponent_id is_home",
        [
            (10, 1, "several", 2, 2, 30, True),
            (30, 2, "no_match", 0, _, _, _),
            (40, 1, "no_match", 0, _, _, _),
            (40, 2, "no_match", 0, _, _, _),
        ],
    ),
    "season_summary": (
        "true",
        "athlete_id rounds appearances total_points mean_points best_points best_round points_stddev price_gain",
        [
            (1, 5, 3, 18, 6, 8, 1, sqrt(12), 2),
            (2, 2, 1, 3, 3, 3, 2, _, 2),
            (3, 2, 2, -1, -1, -1, 1, _, -0.5),
            (4, 1, 1, 50, 50, 50, 1, _, 0),
            (5, 1, 1, 0, 0, 0, 1, _, _),
            (6, 1, 0, 0, _, _, _, _, 0),
        ],
    ),
    "scout_points_breakdown": (
        "true",
        "position code events points points_per_appearance",
        [
            ("Atacante", "A", 1, 5, 2.5),
            ("Meia", "A", 1, 5, 1.25),
            ("Meia", "CA", 1, 1, 0.25),
            ("Meia", "G", 1, 8, 2),
            ("Meia", "g", 3, 3, 0.75),
        ],
    ),
    "points_conceded_by_opponent": (
        "true",
        "opponent_id position appearances rounds mean_points recent_mean_points",
        [(10, "Atacante", 1, 1, -1, _), (30, "Meia", 2, 2, 8, 8)],
    ),
    "home_advantage": (
        "true",
        "position home_count away_count home_mean away_mean advantage",
        [("Atacante", 1, 0, -1, _, _), ("Meia", 1, 2, 8, 5, 3)],
    ),
    "availability_rates": (
        "true",
        "status listed appearances play_rate points_per_listing",
        [
            ("Dúvida", 3, 1, 1 / 3, 0),
            ("Provável", 6, 5, 5 / 6, 67 / 6),
            ("provável", 1, 1, 1, 3),
        ],
    ),
    "price_movers": (
        "true",
        "round_id direction place athlete_id price_change points_surplus",
        [
            (1, "fall", 1, 3, -0.5, -3),
            (1, "rise", 1, 1, 2, 8),
            (1, "rise", 2, 2, 2, -1),
            (9, "rise", 1, 1, 3, 4),
        ],
    ),
    "feature_ranges": (
        "feature IN ('points', 'points_prev', 'price_open', 'pos_goleiro')",
        "feature train_min train_max overall_min overall_max eval_outside test_outside",
        [
            ("points", 2, 8, 2, 8, 0, 0),
            ("points_prev", -1, 2, -1, 8, 0, 1),
            ("price_open", 0, 9, 0, 12, 0, 1),
            ("pos_goleiro", 0, 0, 0, 0, 0, 0),
        ],
    ),
    "scaled_model_rows": (
        "true",
        "athlete_id round_id split points points_prev price_open pos_goleiro",
        [
            (1, 4, "train", 0, 1 / 3, 0, 0),
            (1, 9, "train", 1, 1, 1, 0),
            (1, 12, "test", _, 3, 4 / 3, 0),
            (2, 2, "train", 1 / 6, 1 / 3, 2 / 3, 0),
            (3, 2, "train", _, 0, 1 / 2, 0),
        ],
    ),
    "target_correlations": (
        "feature IN ('points_prev', 'points_mean') OR feature = 'is_home' AND split = 'train'",
        "split feature pairs correlation",
        [
            ("train", "points_prev", 2, 1),
            ("train", "points_mean", 3, -3 / sqrt(294 * 186)),
            ("train", "is_home", 3, _),
            ("eval", "points_prev", 0, _),
            ("eval", "points_mean", 0, _),
        ],
    ),
    "stream_athlete_form": (
        "athlete_id <= 4",
        "athlete_id rounds last_round points_prev points_mean",
        [(1, 4, 9, 8, 5), (2, 2, 2, 3, 1.5), (3, 2, 2, _, -1), (4, 1, 1, 50, 50)],
    ),
    "stream_club_means": (
        "round_id != 9",
        "club_id round_id athletes appearances points_club price_open_club",
        [
            (10, 1, 2, 1, 4, 7),
            (10, 2, 2, 1, 3, 9),
            (10, 4, 1, 1, 2, _),
            (10, 12, 1, 0, _, 12),
            (20, 1, 1, 1, -1, 5),
            (20, 2, 1, 1, _, 4.5),
        ],
    ),
    "stream_price_changes": (
        "athlete_id != 2",
        "athlete_id round_id next_round price_close price_change",
        [
            (1, 1, 2, 12, 2),
            (1, 2, 4, _, _),
            (1, 4, 9, 9, _),
            (1, 9, 12, 12, 3),
            (3, 1, 2, 4.5, -0.5),
        ],
    ),
    "stream_points_scoring": (
        "true",
        "athlete_id record_id status price_open",
        [(1, 112, "Provável", 12)],
    ),
    "market_lookups": (
        "kind != 'status'",
        "kind lookup_id label labels_seen first_seen last_seen",
        [
            ("club", 10, "Alfa", 3, timestamp_at(0), timestamp_at(5)),
            ("position", 4, "Meia", 1, timestamp_at(0), timestamp_at(5)),
            ("position", 6, "Técnico", 1, timestamp_at(0), timestamp_at(5)),
        ],
    ),
    "history_refetch_list": (
        "true",
        "athlete_id reason attempts last_attempt_at",
        [
            (2, "stale", 1, timestamp_at(4)),
            (3, "unusable", 2, timestamp_at(7)),
            (5, "never_fetched", 0, _),
        ],
    ),
    "scout_code_inventory": (
        "true",
        "code known weight mentions athletes leagues events weighted_total",
        [
            ("A", True, 5, 0, 0, 0, 0, 0),
            ("G", True, 8, 2, 2, 1, 1, 8),
            ("XX", False, 1, 1, 1, 1, 1, 1),
            ("ZZ", False, 1, 1, 1, 1, 2, 2),
            ("g", False, 1, 1, 1, 1, 0, 0),
        ],
    ),
    "build_feature_table": (
        "true",
        "athlete_id round_id club_id opponent_id points_mean price_mean points_club scout_g_club",
        [
            (1, 1, 10, 20, _, 11, 4, 4),
            (1, 3, 10, _, 8, 11.5, 2, 0),
            (1, 12, 10, _, 5, 11.5, _, _),
            (2, 1, 10, 20, _, 6, 4, 4),
            (2, 12, 10, _, 0, 6, _, _),
            (6, 12, 10, _, _, _, _, _),
            (_, 1, 20, 10, _, _, _, _),
        ],
    ),
    "feed_unknown_scouts": (
        "code != 'g' OR athlete_id = 6",
        "athlete_id round_id code events events_mean events_club",
        [
            (1, 1, "ZZ", 2, _, 1),
            (1, 3, "ZZ", 0, 2, 0),
            (1, 12, "ZZ", _, 1, _),
            (2, 1, "ZZ", 0, _, 1),
            (2, 12, "ZZ", _, 0, _),
            (6, 12, "ZZ", _, _, _),
            (6, 12, "g", _, _, _),
        ],
    ),
    "history_revisions": (
        "true",
        "fetched_at round_id change changed_fields points_before points_after",
        [
            (timestamp_at(1), 1, "revised", ["scouts"], 7, 7),
            (timestamp_at(5), 1, "revised", ["points"], 7, 8),
            (timestamp_at(5), 2, "removed", [], 1, _),
            (timestamp_at(5), 3, "added", [], _, 2),
        ],
    ),
    "candidate_shortlist": (
        "objective = 'points'",
        "athlete_id dominators",
        [
            (1, 0),
            (3, 0),
            (5, 0),
            (11, 0),
            (12, 1),
            (13, 2),
            (21, 0),
            (22, 0),
            (25, 1),
            (31, 1),
            (32, 2),
            (33, 0),
        ],
    ),
    "minimum_budget": (
        "formation IN ('3-4-3', '4-3-3')",
        "pool_id formation shortfall min_cost",
        [
            (1, "3-4-3", 0, 25.6),
            (1, "4-3-3", 2, _),
            (2, "3-4-3", 11, _),
            (2, "4-3-3", 11, _),
        ],
    ),
    "manual_squad_check": (
        "true",
        "scenario_id picks ineligible total_cost total_value verdict",
        [
            (1, 5, 0, 12.3, 10, "ok"),
            (2, 4, 0, 8.3, 9, "ok"),
            (3, 4, 0, 8.3, 9, "over_budget"),
            (4, 5, 0, 9.3, 10, "wrong_positions"),
            (5, 5, 4, 2, 1, "ineligible_pick"),
            (6, 1, 0, 9, 6, "invalid_formation"),
            (8, 4, 0, 5.3, 6, "ok"),
        ],
    ),
    "manual_squad_bench": (
        "scenario_id IN (1, 5, 7, 99)",
        "scenario_id position starters price_floor bench_id bench_price",
        [
            (1, "Goleiro", 1, 5, 3, 2),
            (1, "Meia", 1, 4, 23, 3),
            (1, "Zagueiro", 3, 1.1, _, _),
            (5, "Goleiro", 1, 2, _, _),
            (5, "Meia", 1, 3, _, _),
        ],
    ),
    "best_single_swap": (
        "true",
        "scenario_id out_id in_id gain new_cost",
        [(1, 21, 22, 3, 14.3), (2, _, _, 0, 8.3), (8, 4, 1, 3, 8.3)],
    ),
    "pick_squads": (
        "scenario_id IN (2, 3, 6) AND position != 'Zagueiro'",
        "scenario_id athlete_id role total_cost",
        [(2, 1, "starter", 8.3), (2, 3, "bench", 8.3), (3, 3, "starter", 5.3)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, name):
    condition, columns, expected_rows = EXPECTED[name]
    assert_rows_equal(
        get_all_queries()[name](spark, data_dir)
        .filter(condition)
        .select(columns.split()),
        rows_to_dicts(columns, expected_rows),
    )


def test_market_status_orders_by_fetch_time_not_arrival_time(spark, tables, output_dir):
    def process_market_batch(hours, *statuses):
        listings = [
            listing(athlete_id, status_id=status_id)
            for athlete_id, status_id in statuses
        ]
        input_dir = tables(
            market_payloads=[payload(make_market_payload(listings), hours)]
        )
        result_df = get_all_queries()["stream_market_status"](
            spark, input_dir, output_dir
        )
        return values(result_df, "athlete_id", "status", "previous_status", "ruled_out")

    assert process_market_batch(9, (1, 7), (1, 2), (2, 99)) == [
        (1, "Dúvida", _, False),
        (2, _, _, False),
    ]
    assert process_market_batch(1, (1, 7), (2, 7)) == [
        (1, "Dúvida", "Provável", True),
        (2, _, "Provável", True),
    ]
    assert process_market_batch(5, (1, 2)) == [
        (1, "Dúvida", "Dúvida", False),
        (2, _, "Provável", True),
    ]


def test_form_leaders_breaks_six_decimal_ties_by_athlete_id(spark, tables):
    points_by_athlete = {
        4: [0.1, 0.2, 0.3],
        2: [0.3, 0.2, 0.1],
        3: [0.2, None, None],
        1: [0.1, 0.1, 0.1],
    }
    reports = [
        report(athlete_id, round_id, points=points)
        for athlete_id, round_points in points_by_athlete.items()
        for round_id, points in enumerate(round_points, 9)
    ]
    upcoming_reports = [
        report(athlete_id, 12, status="Provável") for athlete_id in points_by_athlete
    ]
    data_dir = tables(
        round_stats=reports + upcoming_reports,
        athletes=[
            {"athlete_id": athlete_id, "position": "Meia"}
            for athlete_id in points_by_athlete
        ],
    )
    leaders_df = get_all_queries()["form_leaders"](spark, data_dir)
    assert values(leaders_df, "place", "athlete_id") == [(1, 2), (2, 3), (3, 4), (4, 1)]
