"""Assign every word in a corpus of any size a unique code that a small network can predict in full.

A code consists of a *symbol* and a *rank*. The most frequent words have dedicated symbols. Every other word uses the
symbol of its *shape* (its first and last character), which captures capitalisation, punctuation and language cues.
Ranks start at 1 and follow descending frequency within a symbol. Rank 0 is reserved for out-of-vocabulary (OOV) words.

Only the *head* of the lexicon is broadcast. The tail stays in a table of any size, and lookups are shuffled to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, isnull

from dugout.llm.bundles import bundle, repartition_by_bucket, groups, pack, unpack
from dugout.llm.texts import blocks, flatten_words, split_words, text_blocks
from dugout.llm.window_network import OWN_SYMBOLS, SYMBOLS
from dugout.operators.ranks import with_ranks
from dugout.operators.relational import aggregate, union_by_name
from dugout.session import shuffle_partitions
from dugout.sources.scratch import materialize_as_table
from dugout.sources.tables import small_table

CODE_DTYPE = np.dtype("<i8")

# Lookup result for one word. An OOV word must be spelled out in bytes, plus one terminator byte.
LOOKUP_RESULT_DTYPE = np.dtype([("code", CODE_DTYPE), ("spelt_bytes", "<i8")])

_COUNT_DTYPE = np.dtype("<i4")
_TARGET_BATCH_BYTES = 2**23

# Approximate size of the lexicon bucket a task holds in memory, and the per-word overhead excluding the word itself.
_BUCKET_BYTES, _BYTES_A_WORD = 2**24, 64

_SHAPE = "concat(left(word, 1), right(word, 1))"
_IS_SHORT = "octet_length(word) <= 64"

# Infrequent shapes all fall back to the last symbol.
_SYMBOL_OF_SHAPE = f"coalesce(symbol_of_shape, {SYMBOLS - 1})"


def _count_words(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for words in (split_words(batch["text"]) for batch in text_blocks(batches)):
        bundles, order, offsets = bundle(words.distinct, buckets)
        yield bundles.append_column(
            "counts", pack(words.counts().astype(_COUNT_DTYPE)[order], offsets)
        )


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], text: str
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into non-empty batches of about ``_TARGET_BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for chunk in (
        batch[block] for batch in batches if len(batch) for block in blocks(batch[text])
    ):
        buffer.append(chunk)
        if (buffered_bytes := buffered_bytes + chunk.nbytes) >= _TARGET_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partially aggregate word counts within size-limited batches. A word may appear in several output batches."""
    for bundles in _rebatch_by_size(batches, "words"):
        words = split_words(bundles["words"])
        counts = np.bincount(words.index, unpack(bundles["counts"], _COUNT_DTYPE))
        yield pa.record_batch(
            {"word": words.distinct, "count": counts.astype(np.int64)}
        )


def _total_word_counts(texts: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in the ``text`` column with its total ``count``."""
    count_words = partial(_count_words, buckets=shuffle_partitions(texts.sparkSession))
    bundles_df = texts.select("text").mapInArrow(
        count_words, "bucket INT, words STRING, counts BINARY"
    )
    partial_counts_df = repartition_by_bucket(bundles_df).mapInArrow(
        _merge_counts, "word STRING, count BIGINT"
    )
    return aggregate(partial_counts_df, ["word"], "sum(count) AS count")


def _bundle_codes(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_size(batches, "word"):
        bundles, order, offsets = bundle(batch["word"], buckets)
        yield bundles.append_column(
            "codes", pack(batch["code"].to_numpy().astype(CODE_DTYPE)[order], offsets)
        )


def _resolve_word_codes(
    words: pa.Array, lexicon: pa.RecordBatch, shapes: pa.Table
) -> np.ndarray:
    results = np.zeros(len(words), LOOKUP_RESULT_DTYPE)
    indices = pc.index_in(words, flatten_words(lexicon["words"])[0])
    is_oov = indices.is_null().to_numpy(zero_copy_only=False)
    results["code"][~is_oov] = unpack(lexicon["codes"], CODE_DTYPE)[
        indices.drop_null().to_numpy()
    ]
    oov = words.filter(is_oov).cast(pa.string())
    shape = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(oov, 0, 1), pc.utf8_slice_codeunits(oov, -1), ""
    )
    symbols = (
        shapes["symbol_of_shape"]
        .take(pc.index_in(shape, shapes["shape"]))
        .fill_null(SYMBOLS - 1)
    )
    results["code"][is_oov], results["spelt_bytes"][is_oov] = (
        symbols.to_numpy(),
        pc.binary_length(oov).to_numpy() + 1,
    )
    return results


def _look_up_bundles(
    batches: Iterator[pa.RecordBatch], shapes: pa.Table, keep: list[str]
) -> Iterator[pa.RecordBatch]:
    """Look up word codes by bucket. Each bucket's lexicon rows (non-null ``codes``) must precede its lookup rows."""
    for bucket in groups(batches, "bucket"):
        lexicon_batches = []
        for batch in bucket:
            if not lexicon_batches or batch["codes"][0].is_valid:
                lexicon_batches.append(batch.filter(batch["codes"].is_valid()))
            for lookups in _rebatch_by_size(
                [batch[len(batch) - batch["codes"].null_count :]], "words"
            ):
                words, offsets = flatten_words(lookups["words"])
                results = _resolve_word_codes(
                    words, pa.concat_batches(lexicon_batches), shapes
                )
                yield lookups.select(keep).append_column(
                    "answers", pack(results, offsets)
                )


def _assign_ids_by_frequency(counts_df: DataFrame, key: str, ids: range) -> DataFrame:
    """Assign ``ids`` to the ``len(ids)`` most frequent values of ``key``, in descending order of frequency."""
    top_rows = counts_df.orderBy(desc("count"), key).limit(len(ids)).collect()
    rows = zip((row[key] for row in top_rows), ids)
    return broadcast(
        small_table(counts_df.sparkSession, rows, f"{key} STRING, symbol_of_{key} INT")
    )


def _find_count_threshold(counts_df: DataFrame, size: int) -> int:
    """Return the lowest count threshold that selects at most ``size`` words.

    Uses a histogram, because a plain limit would gather ``size`` words from every partition in one place.
    """
    histogram = (
        aggregate(counts_df, ["count"], "count(*) AS words")
        .orderBy(desc("count"))
        .limit(size + 1)
        .toArrow()
    )
    return (
        int(
            histogram["count"]
            .to_numpy()[histogram["words"].to_numpy().cumsum() > size]
            .max(initial=0)
        )
        + 1
    )


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Word-to-code mapping, split into an in-memory ``head`` and a distributed ``tail``.

    ``counts`` holds word occurrences by symbol and bit length of the rank. ``buckets`` is the number of buckets the
    tail is partitioned into so that each fits in a task's memory.
    """

    head: pa.Table
    tail: DataFrame
    shapes: pa.Table
    counts: np.ndarray
    buckets: int

    @classmethod
    def fit(cls, texts: DataFrame, head_size: int) -> Lexicon:
        """Count and rank all words in the ``text`` column. Ties are broken lexicographically."""
        totals_df = materialize_as_table(_total_word_counts(texts))
        top_words_df = _assign_ids_by_frequency(
            totals_df.filter(_IS_SHORT), "word", range(OWN_SYMBOLS)
        )
        words_df = totals_df.join(top_words_df, "word", "left").selectExpr(
            "*", f"{_SHAPE} AS shape"
        )
        shape_counts_df = aggregate(
            words_df.filter("symbol_of_word IS NULL"), ["shape"], "sum(count) AS count"
        )
        shapes_df = _assign_ids_by_frequency(
            shape_counts_df, "shape", range(OWN_SYMBOLS, SYMBOLS - 1)
        )

        symbol_expr = f"coalesce(symbol_of_word, {_SYMBOL_OF_SHAPE}) AS symbol"
        symbols_df = words_df.join(shapes_df, "shape", "left").selectExpr(
            "word", symbol_expr, "-count AS rarity"
        )
        ranked_df = with_ranks(symbols_df, "symbol", "rarity", "word", few_groups=True)
        code_expr = f"(rank + 1) * {SYMBOLS} + symbol AS code"
        codes_df = ranked_df.selectExpr(
            "*", "length(bin(rank + 1)) AS bits", "-rarity AS count", code_expr
        )
        cells = np.array(
            aggregate(codes_df, ["symbol", "bits"], "sum(count)").collect(), np.int64
        ).reshape(-1, 3)
        counts = np.zeros((SYMBOLS, cells[:, 1].max(initial=1) + 1))
        counts[cells[:, 0], cells[:, 1]] = cells[:, 2]
        in_head = expr(
            f"{_IS_SHORT} AND count >= {_find_count_threshold(totals_df, head_size)}"
        )
        head = (
            codes_df.filter(in_head)
            .select("word", "code", "rarity")
            .toArrow()
            .sort_by("rarity")
        )
        (total_bytes,) = totals_df.selectExpr(
            f"zeroifnull(sum(octet_length(word) + {_BYTES_A_WORD}))"
        ).first()
        num_buckets = max(
            shuffle_partitions(texts.sparkSession), 1 + total_bytes // _BUCKET_BYTES
        )
        return cls(
            head,
            codes_df.filter(~in_head).select("word", "code"),
            shapes_df.toArrow(),
            counts,
            num_buckets,
        )

    def with_codes(self, bundles_df: DataFrame) -> DataFrame:
        """Replace each bundle's ``bucket`` and ``words`` with packed ``answers``. Words must not be in the head."""
        bundle_codes = partial(_bundle_codes, buckets=self.buckets)
        lexicon_df = self.tail.mapInArrow(
            bundle_codes, "bucket INT, words STRING, codes BINARY"
        )
        bucketed_df = repartition_by_bucket(
            union_by_name([lexicon_df, bundles_df])
        ).sortWithinPartitions("bucket", isnull("codes"))
        template_df = bundles_df.selectExpr(
            "* EXCEPT (bucket, words)", "binary(NULL) AS answers"
        )
        return bucketed_df.mapInArrow(
            partial(
                _look_up_bundles, shapes=self.shapes, keep=template_df.columns[:-1]
            ),
            template_df.schema,
        )
