"""Read and write web archives as seekable Zstandard bundles of WARC 1.1 records.

An archive is a folder containing ``bundles/*.warc.zst`` and a Parquet table ``index``, which maps each record id to its
bundle, frame and offset within that frame. Each task attempt writes uniquely named bundles, and Spark commits index
rows only for successful attempts, so orphaned files from a lost executor are never read.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from dugout.llm.seekable import BundleWriter, frame_offsets, read_frame
from dugout.operators.relational import aggregate, join_summary, union_by_name
from dugout.session import compute_partitions
from dugout.sources.scratch import materialize_as_table

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)
_INDEX_BATCH_SIZE = 10_000
_FRAMES_PER_READ = 8
_COPIES_PER_RUN = 10_000


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(capture_key: str, copy_number: int = 0) -> str:
    base_id = uuid.uuid5(uuid.NAMESPACE_URL, capture_key)
    return (uuid.uuid5(base_id, str(copy_number)) if copy_number else base_id).urn


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_PUNCTUATION)


def _format_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Return a page's index entry and serialised WARC record. Revisits keep the HTTP header but omit the payload."""
    payload = page["payload"]
    original = page["original"]
    record_id = _record_id(page["capture"], page["copy"])
    record_type = "revisit" if original else "response"
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{_record_id(original['capture'])}>"
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    entry = {
        "record_id": record_id,
        "page_id": page["page_id"],
        "record_type": record_type,
    }
    return entry, header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(record: bytes, record_id: str) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    if fields.get("WARC-Record-ID") != f"<{record_id}>":
        raise ValueError(f"record {record_id} is not where the index says")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if _sha1(payload) != digest:
            raise ValueError(
                f"the payload of record {record_id} doesn't match its digest"
            )
    return {
        "record_id": record_id,
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_digest": digest,
        "payload": payload,
    }


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)

    def write_records() -> Iterator[dict]:
        pages = (page for batch in batches for page in batch.to_pylist())
        for first_page in pages:
            bundle_name = f"{uuid.uuid4().hex}.warc.zst"
            fs.create_dir(path)
            with fs.open_output_stream(
                f"{path}/{bundle_name}", compression=None
            ) as sink:
                writer = BundleWriter(sink, frame_bytes, level)
                for page in chain([first_page], pages):
                    entry, record = _format_record(page, date)
                    frame, offset = writer.add(record)
                    yield entry | {
                        "bundle": bundle_name,
                        "frame": frame,
                        "offset": offset,
                        "length": len(record),
                    }
                    if sink.tell() >= bundle_bytes:
                        break
                writer.finish()

    return (
        pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
        for entries in batched(write_records(), _INDEX_BATCH_SIZE)
    )


def _read_bundles(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(folder)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for bundle_name, bundle_entries in groupby(entries, itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{bundle_name}") as bundle:
            offsets = frame_offsets(bundle)
            for frame, frame_entries in groupby(bundle_entries, itemgetter("frame")):
                content = read_frame(bundle, offsets, frame)
                spans = map(itemgetter("record_id", "offset", "length"), frame_entries)
                records = [
                    _parse_record(content[start : start + length], record_id)
                    for record_id, start, length in spans
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _with_copy_numbers(captures: DataFrame, duplicate_counts: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index within each group of identical rows.

    ``duplicate_counts`` holds the number of ``copies`` of each duplicated capture. To avoid skew, a duplicated row is
    shuffled once per task and then re-expanded in chunks that are spread across partitions.
    """
    unique_rows = captures.join(duplicate_counts, "capture", "left_anti").selectExpr(
        "*", "0L AS copy"
    )
    start_expr = f"explode(sequence(0L, copies - 1, {_COPIES_PER_RUN})) AS start"
    chunks = (
        captures.join(duplicate_counts, "capture")
        .distinct()
        .selectExpr("*", start_expr)
    )
    repartitioned = chunks.repartition(
        compute_partitions(captures.sparkSession), "capture", "start"
    )
    copy_expr = f"explode(sequence(start, least(start + {_COPIES_PER_RUN}, copies) - 1)) AS copy"
    return union_by_name(
        [unique_rows, repartitioned.selectExpr(*captures.columns, copy_expr)]
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add a content-derived ``capture`` key, a ``copy`` number and, for revisits, the ``original`` capture.

    Only keys and digests are aggregated, and only duplicates are joined back. As long as there are few duplicates,
    the remaining payloads are not shuffled.
    """
    captures = pages.selectExpr("*", "sha2(payload, 256) AS digest").selectExpr(
        "*",
        "concat(coalesce(string(page_id), ''), ' ', digest, ' ', coalesce(url, '')) AS capture",
    )
    agg_exprs = "count(*) AS copies", "max(length(payload)) AS bytes"
    capture_stats = materialize_as_table(
        aggregate(captures, ["capture", "digest", "page_id", "url"], *agg_exprs)
    )
    digest_groups = aggregate(
        capture_stats.where(col("bytes") >= min_revisit_bytes),
        ["digest"],
        "min(struct(page_id IS NULL AS unnamed, page_id, capture, url)) AS first",
        "count(*) AS captures",
    )
    originals = materialize_as_table(
        digest_groups.where("captures > 1").drop("captures")
    )
    duplicate_counts = materialize_as_table(
        capture_stats.where("copies > 1").select("capture", "copies")
    )
    numbered = _with_copy_numbers(captures, duplicate_counts)
    return numbered.join(originals, "digest", "left").selectExpr(
        "page_id",
        "url",
        "payload",
        "capture",
        "copy",
        "IF(first.capture != capture, first, NULL) AS original",
    )


class Archive:
    """A WARC archive in ``folder``, which all executors must reach via PyArrow (shared mount, HDFS, S3 or GCS)."""

    def __init__(self, spark: SparkSession, folder: str):
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        self.spark = spark
        self.folder = (
            path.getFileSystem(spark._jsc.hadoopConfiguration())
            .makeQualified(path)
            .toString()
        )
        self._bundles = (
            quote(self.folder.replace("s3a://", "s3://", 1), safe="/:@") + "/bundles"
        )

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime = _UNKNOWN_DATE,
        frame_bytes: int = 256 * 2**10,
        bundle_bytes: int = 2**30,
        level: int = 3,
    ) -> None:
        """Write a record for each ``(page_id, url, html)`` row. The folder must not already contain an archive.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest page_id is
        stored as a response and the others as revisits. Null ids sort last and ties are broken by URL. Duplicate rows
        each get their own record and record id, and ids are deterministic. Null html is written as an empty payload,
        and a payload larger than ``frame_bytes`` gets its own frame. URLs are percent-encoded, and a missing URL
        becomes ``about:blank``. Other columns are ignored. Empty input produces an archive with no bundles.
        """
        payloads = pages.selectExpr(
            "bigint(page_id) AS page_id",
            "make_valid_utf8(url) AS url",
            "binary(coalesce(html, '')) AS payload",
        )
        write_fn = partial(
            _write_bundles,
            folder=self._bundles,
            date=captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
            frame_bytes=frame_bytes,
            bundle_bytes=bundle_bytes,
            level=level,
        )
        index = _with_originals(payloads, min_revisit_bytes).mapInArrow(
            write_fn, from_arrow_schema(_INDEX_SCHEMA)
        )
        index.write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Read the index: record_id, page_id, record_type, bundle, frame, and offset and length within the frame."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def records(self, entries: DataFrame) -> DataFrame:
        """Read the records for the given ``index`` entries, decompressing only the frames that contain them.

        Returns record_id, page_id, url, record_type, refers_to_record, payload_digest (base32 SHA-1) and payload. The
        payload is verified against the digest for responses and is null for revisits.
        """
        return (
            entries.select("record_id", "bundle", "frame", "offset", "length")
            .repartition(
                self._read_tasks(entries),
                "bundle",
                expr(f"frame DIV {_FRAMES_PER_READ}"),
            )
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(
                partial(_read_bundles, folder=self._bundles),
                from_arrow_schema(_RECORD_SCHEMA),
            )
        )

    def pages(self) -> DataFrame:
        """Read all pages, resolving each revisit to the payload of its original record.

        Returns page_id, url, record_type, refers_to (a page_id), payload_bytes, payload_digest and payload.
        """
        responses, revisits = (
            self.records(self.index().where(col("record_type") == kind))
            for kind in ("response", "revisit")
        )
        responses = responses.withColumn(
            "payload_bytes", F.length("payload").cast("long")
        )
        revisits = materialize_as_table(
            revisits.select("page_id", "url", "record_type", "refers_to_record")
        )
        referenced_ids = revisits.selectExpr("refers_to_record AS record_id").distinct()
        originals = aggregate(
            self.records(self.index().join(referenced_ids, "record_id", "left_semi")),
            ["record_id"],
            "first(page_id) AS refers_to",
            "first(bigint(length(payload))) AS payload_bytes",
            "first(payload_digest) AS payload_digest",
            "first(payload) AS payload",
        )
        resolved = join_summary(
            revisits.withColumnRenamed("refers_to_record", "record_id"),
            originals,
            ["record_id"],
        )
        columns = [
            "page_id",
            "url",
            "record_type",
            "refers_to",
            "payload_bytes",
            "payload_digest",
            "payload",
        ]
        return resolved.unionByName(responses, allowMissingColumns=True).select(columns)

    def _read_tasks(self, entries: DataFrame) -> int:
        """Derive the partition count from the total record size, since index rows are much smaller than records."""
        record_bytes = entries.agg(F.sum("length")).first()[0] or 0
        return max(self.spark.sparkContext.defaultParallelism, record_bytes // 2**28)
