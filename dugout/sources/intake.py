"""Split the raw payloads of all feeds into accepted and rejected, with one validation pass and one write."""

import logging
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from dugout.operators.ranking import first_per_key
from dugout.operators.relational import union_by_name
from dugout.sources.payloads import FEEDS, LATEST_PAYLOAD_ORDER, Feed, validate_payloads
from dugout.sources.snapshots import Snapshot
from dugout.sources.tables import Tables

log = logging.getLogger(__name__)

_OUTCOMES = ("accepted", "empty", "not_an_object", "missing_list")
_SCHEMA = """payload_id BIGINT, league_id BIGINT, request_id BIGINT, round_id INT, fetched_at TIMESTAMP, reason STRING,
    payload STRING, verdict STRING, feed STRING"""


@dataclass(frozen=True)
class Intake:
    """A payload ``snapshot`` partitioned by verdict and feed, so each partition can be read as a separate table."""

    snapshot: Snapshot

    def sort_out(
        self, tables: Tables, newest_only: bool, tag: str = ""
    ) -> dict[tuple[str, str], int]:
        """Validate and deduplicate payloads, write them by verdict, and return the counts per (feed, outcome).

        With ``newest_only``, a valid payload is dropped if a newer valid one exists for the same request. The counts
        are collected as observed metrics during the write, and are also logged.
        """
        validated_df = union_by_name(
            validate_payloads(tables[feed.table], feed) for feed in FEEDS
        )
        # Including payload_id in the key preserves each distinct payload; NULL keeps only the latest per request.
        dedup_key = (
            "IF(reason IS NULL, NULL, payload_id)" if newest_only else "payload_id"
        )
        deduped_df = first_per_key(
            validated_df,
            ["feed", "request_id", "round_id", dedup_key],
            LATEST_PAYLOAD_ORDER,
        )
        classified_df = deduped_df.selectExpr(
            "*", "IF(reason IS NULL, 'accepted', 'rejected') AS verdict"
        )

        metric_keys = list(product((feed.name for feed in FEEDS), _OUTCOMES))
        observation = Observation()
        count_template = (
            "count_if(feed = '{0}' AND coalesce(reason, verdict) = '{1}') AS {0}_{1}"
        )
        observed_df = classified_df.observe(
            observation, *(expr(count_template.format(*key)) for key in metric_keys)
        )
        self.snapshot.replace(observed_df, tag, ["verdict", "feed"])
        counts = {
            key: count
            for key, count in zip(metric_keys, observation.get.values())
            if count
        }
        log.info("payloads by feed and outcome: %s", counts)
        return counts

    def accepted(self, feed: Feed) -> DataFrame:
        """Return the feed's accepted payloads with their original source columns."""
        accepted_df = self.snapshot.read(_SCHEMA).filter(
            f"verdict = 'accepted' AND feed = '{feed.name}'"
        )
        request_columns = (f"request_id AS {feed.request[0]}", *feed.request[1:])
        return accepted_df.selectExpr(
            "payload_id", "league_id", *request_columns, "fetched_at", "payload"
        )

    def rejected(self) -> DataFrame:
        """Return the rejected payloads of all feeds, with their rejection reason and raw text."""
        return (
            self.snapshot.read(_SCHEMA).filter("verdict = 'rejected'").drop("verdict")
        )
