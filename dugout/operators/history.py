"""Parse raw athlete history payloads into one row per round."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dugout.functions.json_values import variant_to_flag, variant_to_integer
from dugout.functions.numbers import number, threshold
from dugout.functions.positions import NOT_A_COACH
from dugout.operators.bloom import apply_bloom_filter
from dugout.session import compute_partitions
from dugout.sources.payloads import HISTORY, get_latest_raw_payloads, parsed

# The round id reported by each element of a parsed history, in array order.
LISTED_ROUNDS = (
    f"transform(body.rodadas.rodada, claimed -> {variant_to_integer('claimed', 'INT')})"
)


def _explode_round_elements(histories: DataFrame, current_round: int) -> DataFrame:
    """Explode each history into one row for the current round and one for each past round it lists.

    Rounds are deduplicated within the payload's row, keeping the last ``element``, which avoids a shuffle.
    """
    with_reversed_rounds = histories.selectExpr(
        "*", f"reverse({LISTED_ROUNDS}) AS listed"
    )
    return (
        with_reversed_rounds.selectExpr(
            "*", f"explode(sequence(1, {current_round})) AS round_id"
        )
        .filter(f"round_id = {current_round} OR array_contains(listed, round_id)")
        .selectExpr(
            "* EXCEPT (body, listed)",
            "body.preco AS current_price",
            "body.mpv AS current_mpv",
            f"""IF(round_id < {current_round},
                   element_at(body.rodadas, -CAST(array_position(listed, round_id) AS INT)), NULL) AS element""",
        )
    )


def extract_history_rounds(histories: DataFrame, current_round: int) -> DataFrame:
    """Convert parsed histories to typed rows: one per listed past round, plus the current round's opening values."""
    with_opening_values = _explode_round_elements(histories, current_round).selectExpr(
        "* EXCEPT (current_price, current_mpv)",
        f"IF(round_id = {current_round}, current_price, element.preco.open) AS price",
        f"IF(round_id = {current_round}, current_mpv, element.mpv) AS mpv",
    )
    return with_opening_values.selectExpr(
        "* EXCEPT (element, price, mpv)",
        "element.status_pre AS status",
        f"{variant_to_flag('element.entrou_em_campo')} AS played",
        f"{number('element.pontos.num')} AS points",
        f"{number('price')} AS price_open",
        f"{threshold('mpv')} AS mpv_open",
        f"transform_values(element.scouts, (code, events) -> {number('events')}) AS scouts",
    )


def get_latest_player_histories(
    roster: DataFrame, history_payloads: DataFrame
) -> DataFrame:
    """Return each roster player's latest usable raw history. A Bloom filter prunes other athletes before validation."""
    return get_latest_raw_payloads(
        apply_bloom_filter(history_payloads, roster.filter(NOT_A_COACH), "athlete_id"),
        HISTORY,
    )


def build_player_stats(
    roster: DataFrame,
    latest_histories: DataFrame,
    current_round: int,
    partition_cols: Sequence[str] = ("athlete_id",),
    num_partitions: int | None = None,
) -> DataFrame:
    """Join roster players to their histories and return one row per round. Only matched histories are parsed.

    The current round takes its status from the market. Raw payloads are repartitioned by the roster columns in
    ``partition_cols`` before parsing, and the output preserves that partitioning.
    """
    players = roster.filter(NOT_A_COACH).selectExpr(
        "* EXCEPT (status, listed_at)", "status AS market_status"
    )
    raw_histories = latest_histories.select("athlete_id", "payload").join(
        players, "athlete_id"
    )
    histories = parsed(
        raw_histories.repartition(
            num_partitions or compute_partitions(roster.sparkSession), *partition_cols
        ),
        HISTORY,
    )
    return extract_history_rounds(histories, current_round).selectExpr(
        "* EXCEPT (status, market_status)",
        f"IF(round_id = {current_round}, market_status, status) AS status",
    )
