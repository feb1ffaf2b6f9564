"""Build features for many leagues and seasons in one run. Athlete, club and round ids can repeat across them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dugout.functions.names import columns_matching, quoted
from dugout.functions.windows import lead_expr, lag_expr, trailing_mean
from dugout.operators.fixtures import CLUB_ROUND_KEYS
from dugout.operators.relational import aggregate, join_summary
from dugout.operators.stats import ATHLETE_ROUND_KEYS, with_form
from dugout.sources.scratch import materialize
from dugout.sources.snapshots import Snapshot


def build_competition_features(
    archive: DataFrame, competition_keys: Sequence[str], event_pattern: str = "scout_.*"
) -> DataFrame:
    """Compute form, closing prices and club means independently for each competition.

    ``archive`` has athlete-round rows with ``club_id``, ``points``, ``price_open`` and the columns matching
    ``event_pattern``; duplicate rows are dropped. ``competition_keys`` lists any columns that identify a competition,
    and they are compared null-safely. A row without a club has a null club mean.

    The archive is evaluated once, eagerly. Per-athlete features are materialized to scratch storage, and the club
    means are computed from that result.
    """
    partition_keys = list(map(quoted, competition_keys))
    event_columns = columns_matching(archive, [event_pattern])
    deduplicated = archive.selectExpr(
        *partition_keys,
        *ATHLETE_ROUND_KEYS,
        "club_id",
        "points",
        "price_open",
        *event_columns,
    ).distinct()
    lag_lead_exprs = (
        f"{lag_expr('points', 1, partition_keys)} AS points_prev",
        f"{lead_expr('price_open', partition_keys)} AS price_close",
    )
    features = with_form(
        deduplicated.selectExpr("*", *lag_lead_exprs),
        ["points", *event_columns],
        partition_keys,
    ).selectExpr(
        "*", f"{trailing_mean('price_close', within=partition_keys)} AS price_mean"
    )
    athlete_columns = [
        *partition_keys,
        *ATHLETE_ROUND_KEYS,
        *"club_id points points_prev points_mean price_open price_close price_mean".split(),
    ]
    event_mean_columns = [f"{column}_mean" for column in event_columns]
    materialized = materialize(
        features.selectExpr(*athlete_columns, *event_mean_columns)
    )

    join_keys_sql = ", ".join([*partition_keys, *CLUB_ROUND_KEYS])
    keyed = materialized.selectExpr(
        f"struct({join_keys_sql}) AS club_round", f"* EXCEPT ({join_keys_sql})"
    )
    means = aggregate(
        keyed.filter("club_round.club_id IS NOT NULL"),
        ["club_round"],
        "avg(points) AS points_club",
    )
    joined = join_summary(keyed, means, ["club_round"], "left")
    return joined.select("*", "club_round.*").selectExpr(
        *athlete_columns, "points_club", *event_mean_columns
    )


def store_archive_features(
    archive: DataFrame, competition_keys: Sequence[str], output_dir: str
) -> DataFrame:
    """Overwrite the ``archive_features`` table with the features of all competitions, and read it back."""
    features = build_competition_features(archive, competition_keys)
    return Snapshot(archive.sparkSession, output_dir, "archive_features").replace(
        features
    )
