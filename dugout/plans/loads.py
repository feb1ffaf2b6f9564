"""Incremental loads and backfills from the weekly report deliveries."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from dugout.functions.numbers import is_in
from dugout.functions.windows import lead_expr
from dugout.operators.bloom import apply_bloom_filter
from dugout.operators.ranking import first_per_key
from dugout.operators.relational import aggregate, union_by_name
from dugout.operators.stats import (
    ATHLETE_ROUND_KEYS,
    LATEST_REPORT_ORDER,
    get_latest_reports_by_athlete,
    newest_reports,
    with_form,
)
from dugout.rules import SEASON, Season
from dugout.session import run_concurrently, unsorted_writes
from dugout.sources.scratch import materialize, materialize_as_table, new_scratch_path
from dugout.sources.snapshots import Snapshot
from dugout.sources.storage import RoundTable
from dugout.sources.tables import SCHEMAS, Tables, small_table
from dugout.sources.versions import Versions

# The form table stores each row's source report columns, so a refresh never rereads old deliveries.
_FORM_INPUT_COLUMNS = (
    *ATHLETE_ROUND_KEYS,
    "record_id",
    "recorded_at",
    "points",
    "price_open",
)
_FORM_SCHEMA = """athlete_id BIGINT, round_id INT, record_id BIGINT, recorded_at TIMESTAMP, points DOUBLE,
    price_open DOUBLE, points_mean DOUBLE, price_close DOUBLE"""
_CHANGE_TOLERANCE = 1e-6

# Fingerprint each weekly delivery by row count and record ID checksum, so a late-arriving file changes its tag.
_DELIVERY_TAG_SQL = "concat('week', load_week, '_', count(*), '_', sum(CAST(xxhash64(record_id) AS DECIMAL(20)))) AS delivery"


def stats_table(spark: SparkSession, output_dir: str) -> RoundTable:
    """Return the table that stores the latest report for each athlete and round."""
    return RoundTable(
        Versions(spark, f"{output_dir}/stats"),
        ATHLETE_ROUND_KEYS,
        SCHEMAS["round_stats"],
    )


def _compare_late_reports(
    late_reports: DataFrame, stored_reports: DataFrame
) -> tuple[DataFrame, set[int], DataFrame]:
    """Compare late-arriving reports against the stored reports, scanning the stored reports once.

    Return the late reports that are new or newer, their round IDs, and the stored reports whose key may match any
    late report.
    """
    keys = ", ".join(ATHLETE_ROUND_KEYS)
    observation = Observation()
    candidate_matches = apply_bloom_filter(
        stored_reports,
        late_reports.to(stored_reports.select(ATHLETE_ROUND_KEYS).schema),
        keys,
    )
    combined = union_by_name(
        [
            late_reports.selectExpr("*", "false AS is_stored"),
            candidate_matches.selectExpr("*", "true AS is_stored"),
        ]
    )
    rank_expr = f"row_number() OVER (PARTITION BY {keys} ORDER BY {LATEST_REPORT_ORDER}, is_stored DESC) AS place"
    # Reports with a null athlete_id are never treated as duplicates.
    retained = (
        combined.selectExpr("*", rank_expr)
        .filter("is_stored OR place = 1 OR athlete_id IS NULL")
        .drop("place")
    )
    corrected_rounds = expr("collect_set(IF(is_stored, NULL, round_id)) AS rounds")
    compared = materialize_as_table(retained.observe(observation, corrected_rounds))
    corrections, candidate_matches = (
        compared.filter(predicate).drop("is_stored")
        for predicate in ("NOT is_stored", "is_stored")
    )
    return corrections, set(observation.get["rounds"]), candidate_matches


def merge_delivery(
    table: RoundTable, delivery: DataFrame, rounds: Collection[int], tag: str = ""
) -> None:
    """Upsert new or newer reports from a delivery that is already deduplicated by athlete and round.

    ``rounds`` lists the rounds in the delivery. Only those partitions are read, and only the changed ones are reread
    and rewritten. Reports for rounds not yet in the table need no comparison, so they are not shuffled.
    The delivery is read more than once.
    """
    corrected_rounds, candidate_matches = set(), None
    if stored_rounds := table.partitions().keys() & rounds:
        is_late = expr(is_in("round_id", sorted(stored_rounds)))
        corrections, corrected_rounds, candidate_matches = _compare_late_reports(
            delivery.filter(is_late), table.read(stored_rounds)
        )
        delivery = union_by_name([delivery.filter(~is_late), corrections])
    table.upsert(delivery, tag, sorted(corrected_rounds), candidate_matches)


def _partition_by_delivery(reports: DataFrame) -> DataFrame:
    """Materialize the latest report per week, athlete and round, partitioned by week so merges avoid a full scan.

    Most keys are unique within a week, so their rows are copied without a shuffle. A count per key finds the duplicates.
    """
    keys = ["load_week", *ATHLETE_ROUND_KEYS]
    duplicate_keys = materialize_as_table(
        aggregate(reports, keys, "count(*) AS reports")
        .filter("reports > 1")
        .select(keys)
    )
    possible_duplicates, unique_reports = (
        apply_bloom_filter(reports, duplicate_keys, ", ".join(keys), rest=invert)
        for invert in (False, True)
    )
    with unsorted_writes(reports.sparkSession):
        return materialize_as_table(
            union_by_name(
                [
                    unique_reports,
                    first_per_key(possible_duplicates, keys, LATEST_REPORT_ORDER),
                ]
            ),
            "load_week",
        )


def round_stats_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the weekly deliveries, oldest first, into a stored table of one report per athlete and round.

    A correction replaces the entire stored row, and stale reports are ignored regardless of arrival order. A delivery
    is skipped only if its current fingerprint is already committed, so an interrupted run resumes at the first
    unmerged delivery, and a week that has since received another file is merged again.
    """
    table = stats_table(spark, output_dir or new_scratch_path(spark, "stats"))
    reports = Tables(spark, data_dir)["round_stats"]
    merged_tags = {version.tag for version in table.versions.committed()}
    delivery_summaries = aggregate(
        reports, ["load_week"], _DELIVERY_TAG_SQL, "collect_set(round_id) AS rounds"
    ).collect()
    pending = sorted(
        row for row in delivery_summaries if row.delivery not in merged_tags
    )
    deliveries = _partition_by_delivery(
        reports.filter(is_in("load_week", [row.load_week for row in pending]))
    )
    for week, tag, rounds in pending:
        merge_delivery(table, deliveries.filter(f"load_week = {week}"), rounds, tag)
    return table.read().selectExpr(
        *ATHLETE_ROUND_KEYS, "* EXCEPT (athlete_id, round_id, scouts)"
    )


def _compute_form_rows(stats: DataFrame) -> DataFrame:
    return with_form(stats.select(*_FORM_INPUT_COLUMNS)).selectExpr(
        "*", f"{lead_expr('price_open')} AS price_close"
    )


def write_form_snapshot(
    reports: DataFrame, output_dir: str, as_of_round: int
) -> Snapshot:
    """Overwrite the point-in-time form snapshot for ``as_of_round``, using only reports delivered before that round."""
    as_of_stats = get_latest_reports_by_athlete(
        reports.filter(f"load_week < {as_of_round} AND round_id <= {as_of_round}")
    )
    form_rows = _compute_form_rows(as_of_stats).select(
        *ATHLETE_ROUND_KEYS,
        "record_id",
        "points",
        "price_open",
        "price_close",
        "points_mean",
    )
    snapshot = Snapshot(reports.sparkSession, output_dir, "form_snapshots", as_of_round)
    snapshot.replace(form_rows)
    return snapshot


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
) -> DataFrame:
    """Backfill the point-in-time form snapshots for the last three rounds.

    The last played round is then restated, which overwrites its snapshot and leaves the other two unchanged. The rows
    are read back through the catalog, in which each snapshot is a partition of one table.
    """
    reports = Tables(spark, data_dir)["round_stats"]
    write_snapshot = partial(
        write_form_snapshot, reports, output_dir or new_scratch_path(spark, "backfill")
    )
    rounds = range(season.current_round - 2, season.current_round + 1)
    snapshots = run_concurrently(
        spark, *(partial(write_snapshot, as_of_round) for as_of_round in rounds)
    )
    for snapshot in snapshots:
        snapshot.publish()
    table_name = write_snapshot(season.last_played).publish()
    return (
        spark.table(table_name)
        .filter(is_in("as_of_round", rounds))
        .selectExpr("as_of_round", "* EXCEPT (as_of_round)")
    )


def form_table(spark: SparkSession, output_dir: str) -> RoundTable:
    """Return the table that stores form and closing price for each athlete and round."""
    return RoundTable(
        Versions(spark, f"{output_dir}/form"), ATHLETE_ROUND_KEYS, _FORM_SCHEMA
    )


def refresh_form(table: RoundTable, new_reports: DataFrame) -> DataFrame:
    """Recompute form for the athletes in ``new_reports``, then upsert and return the changed rows."""

    def has_changed_expr(column: str) -> str:
        return f"coalesce(abs({column} - old.{column}) > {_CHANGE_TOLERANCE}, {column} IS DISTINCT FROM old.{column})"

    stored_rows = table.read().join(
        new_reports.select("athlete_id").distinct(), "athlete_id", "left_semi"
    )
    old_values = stored_rows.selectExpr(
        *ATHLETE_ROUND_KEYS, "struct(record_id, points_mean, price_close) AS old"
    )
    changes = materialize(
        _compute_form_rows(newest_reports(union_by_name([stored_rows, new_reports])))
        .join(old_values, ATHLETE_ROUND_KEYS, "left")
        .filter(
            f"record_id IS DISTINCT FROM old.record_id OR {has_changed_expr('points_mean')} OR {has_changed_expr('price_close')}"
        )
        .selectExpr("* EXCEPT (old)", "IF(old IS NULL, 'insert', 'update') AS change")
    )
    table.upsert(changes.drop("change"))
    return changes.select(
        *ATHLETE_ROUND_KEYS, "change", "record_id", "points_mean", "price_close"
    )


def incremental_form_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
) -> DataFrame:
    """Apply all pending deliveries to the form table and return the inserted or updated rows.

    A missing table is first bootstrapped from the deliveries before the last played week. Applied deliveries are
    tracked in ``form_deliveries``, so skipped weeks and late-arriving files are picked up. A correction to an
    old round also updates the neighbouring rounds whose form or closing price depends on it.
    """
    reports = Tables(spark, data_dir)["round_stats"]
    output_dir = output_dir or new_scratch_path(spark, "form")
    table = form_table(spark, output_dir)
    delivery_log = Snapshot(spark, output_dir, "form_deliveries")
    delivery_tags = dict(aggregate(reports, ["load_week"], _DELIVERY_TAG_SQL).collect())
    if not table.versions.committed():
        table.replace_rounds(
            _compute_form_rows(
                get_latest_reports_by_athlete(
                    reports.filter(f"load_week < {season.last_played}")
                )
            )
        )
        applied_tags = {
            week: tag
            for week, tag in delivery_tags.items()
            if week < season.last_played
        }
    else:
        applied_tags = (
            dict(delivery_log.read().collect()) if delivery_log.version() else {}
        )
    pending_weeks = [
        week for week, tag in delivery_tags.items() if applied_tags.get(week) != tag
    ]
    changes = refresh_form(table, reports.filter(is_in("load_week", pending_weeks)))
    delivery_log.replace(
        small_table(
            spark, delivery_tags.items(), "load_week INT, delivery STRING"
        ).coalesce(1)
    )
    return changes
