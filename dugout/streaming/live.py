"""Write a stream to stored tables, either continuously or until all available input is processed."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

COMPACTION_INTERVAL = 100


@dataclass(frozen=True)
class LiveTable:
    """A table stored under ``folder`` and updated incrementally from ``stream``.

    ``apply`` receives each micro-batch and its tag, and ``read`` returns the result. Every micro-batch adds a directory
    that is merged on read, and ``compact`` rewrites these into one. A running stream compacts automatically. Other
    callers may only call ``compact`` while the stream is stopped.
    """

    stream: DataFrame
    folder: str
    apply: Callable[[DataFrame, str], None]
    read: Callable[[], DataFrame]
    compact: Callable[[], None]

    def start(
        self, compact_every: int | None = COMPACTION_INTERVAL, **trigger: object
    ) -> StreamingQuery:
        """Start or resume the query from its checkpoint, with a Spark trigger such as ``processingTime="1 minute"``.

        The table is fully rewritten every ``compact_every`` batches, counted across runs, so readers merge at most
        that many batches with the base table. Pass ``None`` to leave compaction to the caller.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if compact_every and batch_id and batch_id % compact_every == 0:
                self.compact()
            self.apply(batch_df, f"batch{batch_id}")

        writer = self.stream.writeStream.foreachBatch(write_batch)
        writer = writer.trigger(**trigger) if trigger else writer
        return (
            writer.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .start()
        )

    def catch_up(self, compact_every: int | None = COMPACTION_INTERVAL) -> DataFrame:
        """Process all input that has arrived since the last run and return the table."""
        self.start(compact_every, availableNow=True).awaitTermination()
        return self.read()


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by key, however late duplicates arrive. Rows with the same key must be identical.

    Streaming ``dropDuplicates`` has no map-side step, so on its own it would shuffle every copy of a row to one task.
    """
    return stream_df.mapInArrow(_deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )
