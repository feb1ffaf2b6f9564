"""Edge-case tests for feed ingestion. All payloads, including the deliberately malformed ones, are synthetic."""

import json
import logging
from random import Random

from dugout.plans import feeds
from dugout.rules import Season
from dugout.sources import payloads
from dugout.sources.intake import Intake
from dugout.sources.snapshots import Snapshot
from dugout.sources.tables import Tables
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_history_round,
    listing,
    make_market_payload,
    payload,
    read_job_output,
    values,
)


def test_payloads_are_accepted_or_quarantined_with_first_failure_reason(
    spark, tables, output_dir
):
    reasons = {
        None: "empty",
        " \t\r\n": "empty",
        " ": "not_an_object",
        "<html>503</html>": "not_an_object",
        '{"rodadas": [': "not_an_object",
        '[{"rodadas": []}]': "not_an_object",
        '{"preco": tru, "rodadas": []}': "not_an_object",
        '{"rodadas": [{"rodada": 1,}]}': "not_an_object",
        "null": "not_an_object",
        "{'rodadas': []}": "not_an_object",
        '{"rodadas": []} trailing': "not_an_object",
        '{"rodadas": []}]': "not_an_object",
        '{"rodadas": []}, {"rodadas": []}': "not_an_object",
        '{"rodadas":[]},null]} junk': "not_an_object",
        '{"rodadas":[]},{"seal":1}]} junk': "not_an_object",
        '{}],"sealed":[{},{"rodadas":[]}': "not_an_object",
        "{}": "missing_list",
        '{"rodadas": null}': "missing_list",
        '{"rodadas": "[]"}': "missing_list",
        '{"rodadas": {}}': "missing_list",
        '{"Rodadas": []}': "missing_list",
        ' {"rod\\u0061das" :\n[]} ': None,
        '{"rodadas": [1, null]}': None,
        '{"x": 1, "x": 2, "seal": [], "corrupt": 1, "rodadas": [1]}': None,
    }
    rows = [payload(text, payload_id=i, athlete_id=i) for i, text in enumerate(reasons)]
    data_dir = tables(history_payloads=rows * 2)
    feeds.payload_quarantine(spark, data_dir, output_dir)
    rejected = values(
        feeds.payload_quarantine(spark, data_dir, output_dir),
        "payload_id",
        "payload",
        "reason",
    )
    assert rejected == [(i, *row) for i, row in enumerate(reasons.items()) if row[1]]
    assert (
        values(
            read_job_output(spark, output_dir, "quarantine"),
            "payload_id",
            "payload",
            "reason",
        )
        == rejected
    )
    accepted = values(
        Intake(Snapshot(spark, output_dir, "payloads")).accepted(payloads.HISTORY),
        "payload",
    )
    assert accepted == sorted(
        text for text, reason in reasons.items() if reason is None
    )


def test_fuzzed_payload_validation_matches_python_json_parser(
    spark, tables, output_dir
):
    def count_rounds(text):
        try:
            entries = json.loads(text)["rodadas"]
        except (ValueError, KeyError, TypeError):
            return None
        return len(entries) if isinstance(entries, list) else None

    rounds = [
        make_history_round(1, -2.5, 10, scouts={"G": 1}),
        make_history_round(2, None, 1e-7),
    ]
    valid_json = json.dumps({"extra": [{}, "é"], "rodadas": rounds, "mpv": "-"})
    rng = Random(1)
    texts = []
    for _ in range(5000):
        start = rng.randrange(len(valid_json) + 1)
        mutation = "".join(rng.choices('{}[]",:\\ \n01.-ex', k=rng.randrange(3)))
        texts.append(
            valid_json[:start]
            + mutation
            + valid_json[start + rng.choice([0, 1, 1, 2, 20]) :]
        )
    rows = [payload(text, payload_id=i) for i, text in enumerate(texts)]
    sources = Tables(spark, tables(history_payloads=rows))
    expected = [
        (i, count_rounds(text))
        for i, text in enumerate(texts)
        if count_rounds(text) is not None
    ]
    intake = Intake(Snapshot(spark, output_dir, "payloads"))
    intake.sort_out(sources, newest_only=False)
    assert values(intake.accepted(payloads.HISTORY), "payload_id") == [
        payload_id for payload_id, _ in expected
    ]
    parsed = payloads.parse_usable(sources["history_payloads"], payloads.HISTORY)
    assert (
        values(
            parsed.selectExpr("payload_id", "size(body.rodadas) AS rounds"),
            "payload_id",
            "rounds",
        )
        == expected
    )


def test_intake_stores_and_counts_latest_valid_payloads_and_all_rejects_in_one_write(
    spark, tables, output_dir, plans
):
    texts = ['{"partidas": []}', "", '{"partidas": [1]}', "{}", "{", "{"]
    match_rows = [payload(text, hours=i, payload_id=i) for i, text in enumerate(texts)]
    other_round = payload(texts[0], payload_id=9, round_id=2)
    history = payload({"rodadas": []}, payload_id=2)
    sources = Tables(
        spark,
        tables(
            match_payloads=[*match_rows * 2, other_round], history_payloads=[history]
        ),
    )
    intake = Intake(Snapshot(spark, output_dir, "payloads"))
    assert intake.sort_out(sources, newest_only=True) == {
        ("match", "accepted"): 2,
        ("match", "empty"): 1,
        ("match", "missing_list"): 1,
        ("match", "not_an_object"): 2,
        ("history", "accepted"): 1,
    }
    assert [plan.count("FileScan") for plan in plans] == [3]
    assert values(intake.accepted(payloads.MATCH), "round_id", "payload_id") == [
        (1, 2),
        (2, 9),
    ]
    assert values(intake.rejected(), "payload_id") == [1, 3, 4, 5]
    assert intake.accepted(payloads.MARKET).isEmpty()


def test_recovered_flag_requires_newer_valid_payload_for_same_request(spark, tables):
    rows = [
        payload("", payload_id=1),
        payload({"partidas": []}, payload_id=2),
        payload("", payload_id=3),
        payload("", hours=-1, payload_id=4, round_id=2),
    ]
    quarantine = feeds.payload_quarantine(spark, tables(match_payloads=rows))
    assert values(quarantine, "payload_id", "recovered") == [
        (1, True),
        (3, False),
        (4, False),
    ]


def test_roster_keeps_last_listing_and_resolves_lookups_by_nested_id(spark, tables):
    clubs = {
        "20": {"id": "10", "nome_fantasia": "Águia"},
        "a": {"id": 10, "nome_fantasia": "Zebra"},
        "b": {"id": 10},
        "c": {"id": 11, "nome_fantasia": 5},
        "d": {"nome_fantasia": "No id"},
        "e": "no entry",
    }
    athletes = [
        listing(1, apelido="first"),
        listing("1", apelido=" last\n", posicao_id="4"),
        listing(2),
        listing(2, clube_id=20),
        listing(3, clube_id="11.0", apelido=7),
        listing(4, status_id=True),
        listing(6, apelido='{"apelido": 7} 🧤'),
        listing(7, apelido="10"),
        listing(8, apelido={"nome": ["x"]}),
        listing(None),
        listing(1.5),
        "no listing",
    ]
    rows = [
        payload(make_market_payload([listing(9)]), hours=1),
        payload(make_market_payload(athletes, clubes=clubs), hours=2),
        payload({"atletas": None}, hours=3),
        payload({"atletas": [listing(5), listing(1)], "clubes": []}, division_id=2),
    ]
    data_dir = tables(market_payloads=rows)
    roster = values(
        feeds.market_roster(spark, data_dir),
        "athlete_id",
        "nickname",
        "club",
        "position",
    )
    assert roster == [
        (1, " last\n", "Zebra", "Meia"),
        (3, None, None, "Meia"),
        (6, '{"apelido": 7} 🧤', "Zebra", "Meia"),
        (7, "10", "Zebra", "Meia"),
        (8, None, "Zebra", "Meia"),
    ]
    dropped = values(
        feeds.dropped_listings(spark, data_dir),
        "athlete_id",
        "bad_club",
        "bad_position",
        "bad_status",
    )
    assert dropped == [
        (2, True, False, False),
        (4, False, False, True),
        (5, True, True, True),
    ]


def test_change_log_versions_span_days_and_reverted_value_starts_new_version(
    spark, tables
):
    statuses = {0: 7, 1: 7, 30: 7, 31: None, 32: None, 33: 7, 100: 7}
    rows = [
        payload(make_market_payload([listing(1, status_id=status)]), hours)
        for hours, status in statuses.items()
    ]
    edge_cases = [
        payload(make_market_payload([listing(1, status_id=2)]), 100),
        payload(make_market_payload([]), 50),
    ]
    change_log = feeds.market_change_log(
        spark, tables(market_payloads=[*rows, *rows, *edge_cases])
    )
    versions = [
        (1, 7, 3, 0, 31),
        (2, None, 2, 31, 33),
        (3, 7, 2, 33, 100),
        (4, 2, 1, 100, None),
    ]
    expected = [
        {
            "version": n,
            "status_id": status,
            "sightings": count,
            "valid_from": timestamp_at(start),
            "valid_to": end and timestamp_at(end),
        }
        for n, status, count, start, end in versions
    ]
    assert_rows_equal(change_log.drop("athlete_id", "club_id", "position_id"), expected)


def test_club_fixtures_prefers_later_home_match_over_earlier_away_match(
    spark, tables, caplog
):
    pairs = [(10, 20), ("20", 30), (10, 40), (50, None), (None, None)]
    body = {
        "rodada": 9,
        "partidas": [
            {"clube_casa_id": home, "clube_visitante_id": away} for home, away in pairs
        ],
    }
    data_dir = tables(
        match_payloads=[
            payload(body),
            payload(body, round_id=13),
            payload("{", hours=1),
        ]
    )
    with caplog.at_level(logging.WARNING, "dugout"):
        fixtures = feeds.club_fixtures(spark, data_dir)
    assert "by round: {1: 1}" in caplog.text
    assert values(fixtures, "round_id", "club_id", "opponent_id", "is_home") == [
        (1, 10, 20, True),
        (1, 20, 30, True),
        (1, 30, 20, False),
        (1, 40, 10, False),
        (1, 50, None, True),
    ]


def test_history_handles_missing_rounds_and_type_mismatches(spark, tables):
    rounds = [
        make_history_round(
            4,
            4.1,
            11,
            entrou_em_campo="1",
            mpv="n/d",
            scouts={"G": None, "g": 3, "A": "2"},
        ),
        make_history_round(1, 99, 99),
        None,
        make_history_round("1", "9.0", "10", mpv="-", scouts={"G": 1}),
        {
            "rodada": 2.0,
            "status_pre": 1,
            "entrou_em_campo": "yes",
            "preco": 5,
            "pontos": {"num": True},
            "scouts": [],
        },
        make_history_round(12, 50, 50),
    ]
    data_dir = tables(
        market_payloads=[
            payload(
                make_market_payload(
                    [listing(1), listing(2), listing(3), listing(4, posicao_id=6)]
                )
            )
        ],
        history_payloads=[
            payload({"preco": "11.5", "mpv": 2, "rodadas": rounds}),
            *(
                payload({"preco": "NaN", "rodadas": []}, athlete_id=athlete)
                for athlete in (2, 4, 5)
            ),
        ],
        scout_weights=[{"code": "G", "weight": 8.0}],
    )
    columns = "athlete_id round_id status played points points_prev price_open price_close mpv_open scout_g scout_a"
    assert values(feeds.athlete_history(spark, data_dir), *columns.split()) == [
        (1, 1, "Dúvida", 1, 9.0, None, 10.0, None, 0.0, 8.0, 0.0),
        (1, 2, None, None, None, 9.0, None, 11.0, None, 0.0, 0.0),
        (1, 4, "Dúvida", 1, 4.1, None, 11.0, 11.5, None, 0.0, 2.0),
        (1, 12, "Provável", None, None, 4.1, 11.5, None, 2.0, None, None),
        (2, 12, "Provável", None, None, None, None, None, None, None, None),
    ]
    gaps = feeds.history_gaps(spark, data_dir, Season.going_into(6)).filter(
        "athlete_id < 3"
    )
    assert values(
        gaps, "entries", "missing_rounds", "repeated_rounds", "stray_entries"
    ) == [
        (0, [1, 2, 3, 4, 5], [], 0),
        (6, [3, 5], [1], 2),
    ]
    early_history = feeds.athlete_history(spark, data_dir, Season.going_into(2))
    assert values(early_history, "athlete_id", "round_id", "price_open") == [
        (1, 1, 10.0),
        (1, 2, 11.5),
        (2, 2, None),
    ]


def test_history_handles_duplicate_keys_escaped_keys_and_numeric_formats(spark, tables):
    history = r"""{"x": 1, "x": 2, "rodadas": [
        {"rodada": 1, "preco": 5, "status\u005Fpr\u0065": 7, "pontos": {"num": 1e100}},
        {"rodada": 0.2e1, "st\u0061tus_pre": "7"}]}"""
    data_dir = tables(
        market_payloads=[payload(make_market_payload([listing(12345678.0)]))],
        history_payloads=[payload(history, athlete_id=12345678)],
    )
    rounds = values(
        feeds.athlete_history(spark, data_dir), "round_id", "status", "points"
    )
    assert rounds == [(1, None, 1e100), (2, "7", None), (12, "Provável", None)]


def test_feature_schema_evolves_as_unknown_scout_codes_appear_and_disappear(
    spark, tables, output_dir
):
    def get_extra_features(df):
        return (
            df.filter("round_id = 1")
            .select([name for name in df.columns if "extra" in name])
            .first()
            .asDict()
        )

    def ingest_and_read_extra_features(hours, scouts):
        history_payload = payload(
            {"rodadas": [make_history_round(1, 0, 5, scouts=scouts)]}, hours
        )
        result = feeds.feed_unknown_scouts(
            spark, tables(history_payloads=[history_payload]), output_dir
        )
        assert result.count() == 2 * len(scouts)
        return get_extra_features(read_job_output(spark, output_dir, "features"))

    data_dir = tables(market_payloads=[payload(make_market_payload([listing(1)]))])
    expected = {"extra_zz": 3, "extra_zz_mean": None, "extra_zz_club": 3}
    assert ingest_and_read_extra_features(1, {"ZZ": 3}) == expected
    assert (
        get_extra_features(
            feeds.build_feature_table(spark, data_dir, extra_codes=["ZZ"])
        )
        == expected
    )
    assert ingest_and_read_extra_features(2, {}) == {}
