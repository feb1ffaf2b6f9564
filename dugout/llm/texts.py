"""Running vectorised code over whole texts inside tasks, a bounded block at a time."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dugout.llm.ragged import lengths_to_offsets, concat_ranges, run_sums

_BLOCK_BYTES = 4 * 2**20


def valid_text(column: str) -> Column:
    """The text as tasks get it: null is empty, and bytes that aren't UTF-8 become replacement characters."""
    return make_valid_utf8(coalesce(column, lit("")))


def blocks(texts: pa.Array, size: int = _BLOCK_BYTES) -> Iterator[slice]:
    """Consecutive runs of whole texts, each of at most ``size`` bytes beside its first text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    for start, stop in pairwise([0, *cuts.tolist(), len(texts)]):
        yield slice(start, stop)
        # Arrow keeps freed memory for reuse, and a worker that outlives its task would hold on to it.
        pa.default_memory_pool().release_unused()


def text_blocks(
    batches: Iterator[pa.RecordBatch], size: int = _BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in ``blocks`` of their column ``text``. A batch's blocks reuse each other's memory."""
    for batch in batches:
        yield from [batch[block] for block in blocks(batch["text"], size)]
    pa.default_memory_pool().release_unused()


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def with_text_metrics(
    docs: DataFrame, text: Column, schema: str, measure: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """``docs`` with the columns of ``schema``, which ``measure`` computes from a block of non-null texts.

    They replace any columns of the same names. Only the text travels to Python, and nothing is shuffled.
    """
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    @arrow_udf(struct)
    def measured(texts: pa.Array) -> pa.Array:
        parts = [
            pa.record_batch(list(measure(texts[block])), arrow_schema)
            for block in blocks(texts)
        ]
        return pa.concat_batches(parts).to_struct_array()

    # Behind a generator, the function is not evaluated again for a filter on its result.
    return docs.drop(*struct.names).select("*", inline(array(measured(text))))


class TokenizedTexts(NamedTuple):
    """The words of a block of texts, so that what depends on a word alone is worked out once per distinct word.

    Text ``i`` consists of ``distinct[index[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """How often each distinct word occurs."""
        return np.bincount(self.index, minlength=len(self.distinct))

    def sums(self, per_word: np.ndarray) -> np.ndarray:
        """Per text, the sum over its words of a value given for each distinct word."""
        return run_sums(per_word.take(self.index, axis=0), self.offsets)

    def expand(
        self, parts: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """From a run of parts for each distinct word, the run of each text and the offsets of those."""
        lengths = np.diff(offsets)[self.index]
        return (
            parts[concat_ranges(offsets[self.index], lengths)],
            lengths_to_offsets(lengths)[self.offsets],
        )


def flatten_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII white space, one text after the other, and the offsets of the texts among them."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    offsets = parts.offsets.to_numpy()
    return parts.values.filter(is_word), offsets - np.flatnonzero(
        ~is_word
    ).searchsorted(offsets)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The runs between ASCII white space."""
    running, offsets = flatten_words(texts)
    words = running.dictionary_encode()
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), offsets)
