"""Helpers for batching words before a shuffle, because per-row overhead far exceeds the size of a word.

Each word is hashed to a *bucket*. A *bundle* is a row of space-separated words from one bucket. Numeric values for
those words are packed into a single binary value in the same row.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dugout.llm.ragged import lengths_to_offsets
from dugout.session import shuffle_partitions


def bundle(
    words: pa.Array, buckets: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return ``(bucket, words)`` rows, the indices that sort the words by bucket, and the row offsets into them."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    bucket_ids = (
        np.fromiter(map(zlib.crc32, word_bytes), np.uint32, len(words)) % buckets
    )
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(sizes).astype(np.int32)
    offsets = lengths_to_offsets(sizes[nonempty_buckets])
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, words.take(order)), pa.scalar(" ", words.type)
    )
    return (
        pa.record_batch({"bucket": nonempty_buckets, "words": joined}),
        order,
        offsets,
    )


def repartition_by_bucket(df: DataFrame) -> DataFrame:
    """Co-locate each bucket's rows in one partition, spreading buckets evenly across partitions."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), "bucket")


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise ``values`` into one binary value per pair of consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(packed: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Deserialise all non-null binary values into one flat array."""
    return np.frombuffer(
        b"".join(packed.drop_null().to_numpy(zero_copy_only=False)), dtype
    )


def groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batches for each value of the integer column ``key``. Input must be sorted by ``key``."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, starts = np.unique(batch[key].to_numpy(), return_index=True)
        return (
            batch[start:stop]
            for start, stop in pairwise([*starts.tolist(), len(batch)])
        )

    return (
        group
        for _, group in groupby(
            chain.from_iterable(map(split_by_key, batches)),
            lambda batch: batch[key][0].as_py(),
        )
    )
