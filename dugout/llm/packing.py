"""Pack documents into training sequences with bounded-space online best-fit bin packing.

Each task tokenises its documents and assigns each piece, in arrival order, to one of a bounded number of open sequences
(Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First", 2001). Sequences never span tasks,
so tokens are not shuffled, hot sources and duplicate groups cause no skew, and a failed task can simply be retried.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dugout.llm.ragged import split_runs, lengths_to_offsets
from dugout.llm.texts import blocks, valid_text
from dugout.llm.tokens import TokenEncoder
from dugout.llm.training import share
from dugout.operators.relational import aggregate

_PIECE_COLUMNS = "piece INT, start BIGINT, length BIGINT, ids BINARY, sequence_id BIGINT, offset BIGINT"
_SEQUENCES_PER_TASK = 2**33

# Every task leaves a few partially filled sequences, so partitions with less text than this are coalesced.
_BYTES_PER_TASK = 8 * 2**20


class OpenBins:
    """Best-fit bin packer with at most ``limit`` open bins. Bin ids are assigned sequentially from ``first_id``.

    Free space is tracked in a bitmask, where bit ``n`` is set if an open bin has exactly ``n`` free slots. The best fit
    for an item is the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self._capacity = capacity
        self._vacancies = limit
        self._next_id = first_id
        self._free_spaces = 0
        self._bins_by_space = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the best-fitting bin, or a new one if none fits, and return the bin id and the item's offset.

        A bin is closed when it is full. If a new bin would exceed the open-bin limit, the fullest bin is closed first.
        """
        free_space = self._tightest(length)
        if free_space:
            bin_id = self._take(free_space)
        else:
            if not self._vacancies and length < self._capacity:
                self._take(self._tightest(1))
            bin_id, free_space = self._next_id, self._capacity
            self._next_id += 1
        if free_space > length:
            self._bins_by_space[free_space - length].append(bin_id)
            self._free_spaces |= 1 << (free_space - length)
            self._vacancies -= 1
        return bin_id, self._capacity - free_space

    def _tightest(self, length: int) -> int | None:
        fit_mask = self._free_spaces >> length
        return length + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else None

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._vacancies += 1
        return bins.pop()


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    capacity: int,
    open_bins: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    bins = OpenBins(
        capacity, open_bins, TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
    )
    for docs in (batch[block] for batch in batches for block in blocks(batch["text"])):
        token_ids, doc_offsets = encoder.value.encode(docs["text"])
        token_ids = np.insert(token_ids, doc_offsets[1:], end_id)
        doc_indices, starts, lengths = split_runs(np.diff(doc_offsets) + 1, capacity)
        sequence_ids, sequence_offsets = zip(*map(bins.place, lengths.tolist()))
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "piece": (starts // capacity).astype(np.int32),
                "start": starts,
                "length": lengths,
                "ids": [
                    piece.tobytes()
                    for piece in np.split(token_ids, lengths_to_offsets(lengths)[1:-1])
                ],
                "sequence_id": sequence_ids,
                "offset": sequence_offsets,
            }
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    open_bins: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start (in the document), length, ids, sequence_id and offset (in the
    sequence).

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than ``capacity`` are split,
    into full-length pieces and a remainder. ``ids`` holds little-endian unsigned 32-bit integers. Pieces in a sequence
    are contiguous from offset 0, and best-fit ties go to the most recently extended sequence. The assignment of pieces
    to sequences depends on row order.

    Null or empty text is encoded as just the end token. Every row is packed, including duplicates and rows with a null
    id. Other columns are ignored, and empty input produces no pieces.
    """
    if min(capacity, open_bins) < 1:
        raise ValueError("capacity and open_bins must be positive")
    encoder = share(
        docs.sparkSession,
        TokenEncoder(Path(tokenizer_path).read_text(encoding="utf-8")),
    )
    texts = docs.select(col(doc_id).alias("doc_id"), valid_text(text).alias("text"))
    pack_fn = partial(
        _pack_batches,
        encoder=encoder,
        capacity=capacity,
        open_bins=open_bins,
        end_id=end_id,
    )
    schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_PIECE_COLUMNS}"
    )
    total_bytes = texts.selectExpr("zeroifnull(sum(octet_length(text) + 1))").first()[0]
    return texts.coalesce(max(1, total_bytes // _BYTES_PER_TASK)).mapInArrow(
        pack_fn, schema
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, length, ids, and per-piece doc_ids and offsets for attention masks."""
    sorted_parts_expr = "array_sort(collect_list(struct(offset, doc_id, ids))) AS parts"
    return aggregate(
        pieces, ["sequence_id"], "sum(length) AS length", sorted_parts_expr
    ).selectExpr(
        "sequence_id",
        "length",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
