"""Stream processing of managers' squad requests."""

from pyspark.sql import DataFrame, SparkSession

from dugout.operators.frontier_table import FrontierTable
from dugout.operators.relational import union_by_name
from dugout.operators.selection import normalize_requests
from dugout.plans.squads import SQUAD_COLUMNS
from dugout.rules import SEASON, Season
from dugout.sources.scratch import materialize, new_scratch_path
from dugout.sources.storage import StoredTable
from dugout.sources.tables import SCHEMAS, Tables, small_table
from dugout.sources.versions import Versions
from dugout.streaming.live import LiveTable, deduplicate_stream

_ANSWERS_SCHEMA = """scenario_id BIGINT, requested_at TIMESTAMP, status STRING, total_value DOUBLE,
    starter_ids ARRAY<BIGINT>, total_cost DOUBLE"""


def live_scenario_answers(
    tables: Tables, folder: str, season: Season = SEASON
) -> LiveTable:
    """Build the live answers table, looking up new requests in stored frontiers and computing only missing ones."""
    frontiers = FrontierTable.of(tables["candidates"], season.current_round, folder)
    answers = StoredTable(
        Versions(tables.spark, f"{folder}/answers"), ["scenario_id"], _ANSWERS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # AQE is disabled in a stateful stream's session. Union onto an empty table to run in the main session instead.
        requests_df = union_by_name(
            [small_table(tables.spark, [], SCHEMAS["scenarios"]), materialize(batch_df)]
        )
        answers_df = frontiers.answer(normalize_requests(requests_df))
        answers.upsert_once(
            answers_df.selectExpr(
                "scenario_id", "requested_at", "status", *SQUAD_COLUMNS
            ),
            tag,
        )

    deduplicated_df = deduplicate_stream(tables.stream("scenarios"), "scenario_id")
    return LiveTable(
        deduplicated_df, folder, process_batch, answers.read, answers.compact
    )


def stream_scenario_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: Season = SEASON,
) -> DataFrame:
    """Return one stored answer per distinct request: the optimal starters, or the reason there is no solution."""
    folder = output_dir or new_scratch_path(spark, "answers")
    return live_scenario_answers(Tables(spark, data_dir), folder, season).catch_up()
