"""Helpers for ragged arrays: variable-length runs, such as the words of many texts, stored in one flat array."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_runs(
    lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs into ``max_length`` chunks plus a remainder. Return each chunk's run, start in that run and length."""
    num_chunks = -(-lengths // max_length)
    run_ids = np.repeat(np.arange(len(lengths)), num_chunks)
    starts = concat_ranges(np.zeros_like(num_chunks), num_chunks) * max_length
    return run_ids, starts, np.minimum(max_length, lengths[run_ids] - starts)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` between consecutive offsets. An empty run sums to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def to_space_delimited_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Join words with spaces, adding a leading and a trailing space. Return the bytes and the delimiter offsets."""
    joined = b" ".join(
        [b"", *words.cast(pa.large_binary()).to_numpy(zero_copy_only=False), b""]
    )
    return np.frombuffer(joined, np.uint8), lengths_to_offsets(
        pc.binary_length(words).to_numpy() + 1
    )
