"""Score documents by masked pseudo-likelihood.

Each word is masked in turn and predicted from its left and right context. A document's score is the sum of those
conditional log-probabilities (Salazar et al., "Masked Language Model Scoring", 2020).

The network is trained on the whole corpus by iterative parameter mixing (McDonald et al., "Distributed Training
Strategies for the Structured Perceptron", 2010): documents are sharded by content hash, a model replica is trained on
each shard, and Spark averages the replicas. Results are therefore independent of row order and file layout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dugout.llm.bundles import bundle, groups, pack, unpack
from dugout.llm.lexicon import LOOKUP_RESULT_DTYPE, CODE_DTYPE, Lexicon
from dugout.llm.ragged import lengths_to_offsets, run_sums
from dugout.llm.texts import blocks, flatten_words, text_blocks, valid_text
from dugout.llm.training import share, sum_over_tasks
from dugout.llm.window_network import (
    BOUNDARY_CODE,
    CONTEXT_RADIUS,
    SYMBOLS,
    WindowNetwork,
)
from dugout.operators.relational import aggregate, union_by_name
from dugout.session import shuffle_partitions
from dugout.sources.scratch import materialize_as_table

_ENTRY_DTYPE = np.dtype("<i4")
_PACKED_BLOCK_BYTES = 2**19

# Arrow rehashes the lexicon head for every block, so a block should contain many more words than the head.
_TEXT_BLOCK_BYTES = 12 * 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The corpus is split into ``parts``, and the replicas are averaged after each part.

    Each word is a prediction target once, and each replica trains on about ``shard_words`` words. ``lexicon_size`` caps
    the number of broadcast codes. The rest are looked up through a shuffle, so it does not affect results.
    """

    parts: int = 4
    shard_words: int = 1_000_000
    learning_rate: float = 0.01
    lexicon_size: int = 200_000
    seed: int = 0


def _select_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(col(doc_id).alias("doc_id"), valid_text(text).alias("text"))


def _encode_batches(
    batches: Iterator[pa.RecordBatch], head: Broadcast, buckets: int
) -> Iterator[pa.RecordBatch]:
    """For each block, yield bundles of its distinct tail words, then its texts, whose ``others`` index those words."""
    for rows in text_blocks(batches, _TEXT_BLOCK_BYTES):
        words, offsets = flatten_words(rows["text"])
        entries = (pc.index_in(words, head.value).fill_null(-1).to_numpy() + 1).astype(
            _ENTRY_DTYPE
        )
        byte_planes = entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T.copy()
        doc_buffers = (
            byte_planes[:, start:stop].ravel()
            for start, stop in pairwise(offsets.tolist())
        )
        compressed = pa.array(
            map(zstandard.ZstdCompressor(1).compress, doc_buffers), pa.binary()
        )
        (tail_positions,) = np.nonzero(entries == 0)
        tail_words = words.take(tail_positions).dictionary_encode()
        bundles, order, _ = bundle(tail_words.dictionary, buckets)
        inverse_order = np.empty(len(order), _ENTRY_DTYPE)
        inverse_order[order] = np.arange(len(order))
        tail_indices = pack(
            inverse_order[tail_words.indices.to_numpy()],
            tail_positions.searchsorted(offsets),
        )
        texts = (
            rows.select(["doc_id", "lot"])
            .append_column("entries", compressed)
            .append_column("others", tail_indices)
        )
        combined = pa.concat_tables(
            [pa.table(bundles), pa.table(texts)], promote_options="default"
        )
        yield from combined.append_column(
            "place", pa.array(np.arange(len(combined)))
        ).to_batches()


def _apply_lookup_results(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each block's lookup results back to its texts. Bundle rows must precede text rows within a block."""
    for block in groups(batches, "block"):
        rows = pa.concat_batches(list(block))
        texts = rows[rows["others"].null_count :]
        lookups = unpack(rows["answers"], LOOKUP_RESULT_DTYPE).take(
            unpack(texts["others"], _ENTRY_DTYPE)
        )
        offsets = lengths_to_offsets(
            pc.binary_length(texts["others"]).to_numpy() // _ENTRY_DTYPE.itemsize
        )
        resolved = texts.select(["row_no", "lot", "part"]).append_column(
            "beyond_head", pack(lookups["code"], offsets)
        )
        yield resolved.append_column(
            "spelt_bytes",
            pa.array(run_sums(lookups["spelt_bytes"], offsets), pa.int64()),
        )


def _encode_corpus(texts: DataFrame, lexicon: Lexicon, parts: int = 1) -> DataFrame:
    """Materialise each text as a row of head indices (``entries``) and a row of any tail codes (``beyond_head``).

    Head indices start at 1 in descending order of frequency, and 0 marks a tail word (one not in the lexicon head).
    They are compressed by byte plane because the high planes are mostly zero. ``lot`` is a hash of the id and text.
    """
    encode_fn = partial(
        _encode_batches,
        head=share(texts.sparkSession, lexicon.head["word"]),
        buckets=lexicon.buckets,
    )
    text_schema = f"doc_id {dict(texts.dtypes)['doc_id']}, lot BIGINT, entries BINARY, others BINARY"
    schema = f"bucket INT, words STRING, {text_schema}, place BIGINT"
    # Every step uses mapInArrow. A scalar UDF would start a second pool of Python workers, which stay in memory.
    encoded = texts.selectExpr("*", "xxhash64(doc_id, text) AS lot").mapInArrow(
        encode_fn, schema
    )
    with_part = encoded.selectExpr(
        "*",
        f"int(pmod(lot, {parts})) AS part",
        "monotonically_increasing_id() AS row_no",
    )
    stored = materialize_as_table(with_part, "part").selectExpr(
        "*", "row_no - place AS block"
    )
    text_rows = stored.filter("part IS NOT NULL")
    bundles = stored.filter("part IS NULL")

    lookup_results = lexicon.with_codes(
        bundles.select("block", "row_no", "bucket", "words")
    )
    unresolved = text_rows.filter("length(others) > 0").select(
        "block", "row_no", "lot", "part", "others"
    )
    combined = (
        union_by_name([lookup_results, unresolved])
        .repartition("block")
        .sortWithinPartitions("row_no")
    )
    resolved = combined.mapInArrow(
        _apply_lookup_results,
        "row_no BIGINT, lot BIGINT, part INT, beyond_head BINARY, spelt_bytes BIGINT",
    )
    return union_by_name(
        [
            text_rows.select("doc_id", "lot", "entries", "row_no", "part"),
            materialize_as_table(resolved, "part"),
        ]
    )


def _shard_texts(encoded: DataFrame, num_shards: int) -> DataFrame:
    """Merge the encoded rows into one per text, partitioned by shard and sorted by shard and content hash."""
    with_shard = encoded.selectExpr(
        "*", f"int(pmod(xxhash64(lot), {num_shards})) AS shard"
    )
    partitioned = with_shard.repartitionById(
        min(num_shards, shuffle_partitions(encoded.sparkSession)), "shard"
    )
    merge_exprs = (
        f"first({name}, true) AS {name}"
        for name in ("doc_id", "entries", "beyond_head", "spelt_bytes")
    )
    return aggregate(
        partitioned, ["shard", "lot", "row_no"], *merge_exprs
    ).sortWithinPartitions("shard", "lot")


def _concat_text_codes(
    texts: Iterable[tuple[bytes, bytes | None]], head_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated, boundary-padded codes and offsets. Each span includes its trailing padding."""
    padding = np.full((_ENTRY_DTYPE.itemsize, CONTEXT_RADIUS), 255, np.uint8)
    segments, tail_codes, decompress = (
        [padding],
        [],
        zstandard.ZstdDecompressor().decompress,
    )
    for compressed, doc_tail_codes in texts:
        segments += [
            np.frombuffer(decompress(compressed), np.uint8).reshape(
                _ENTRY_DTYPE.itemsize, -1
            ),
            padding,
        ]
        tail_codes.append(doc_tail_codes or b"")
    entries = (
        np.column_stack(list(np.concatenate(segments, axis=1)))
        .ravel()
        .view(_ENTRY_DTYPE)
    )
    codes = head_codes.take(entries)
    codes[np.flatnonzero(entries == 0)] = np.frombuffer(
        b"".join(tail_codes), CODE_DTYPE
    )
    return codes, lengths_to_offsets([segment.shape[1] for segment in segments])[1::2]


def _train_replicas(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    training: TrainingConfig,
    part: int,
) -> np.ndarray:
    """Train a replica per shard in a task. Return the word-count-weighted parameter sum, then the total word count."""
    rank_bits, initial_parameters, head_codes = shared.value
    weighted_sum = np.zeros(len(initial_parameters) + 1)
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for shard, shard_rows in groupby(rows, lambda row: row[0]):
        codes, _ = _concat_text_codes((row[1:] for row in shard_rows), head_codes)
        network = WindowNetwork(rank_bits, initial_parameters.copy())
        rng = np.random.default_rng([training.seed, part, shard])
        num_words = network.train(
            codes, training.learning_rate * (1 - part / training.parts), rng
        )
        weighted_sum += np.append(network.parameters.astype(np.float64), 1) * num_words
    return weighted_sum


def _broadcast_model(network: WindowNetwork, lexicon: Lexicon) -> Broadcast:
    """Broadcast the network and the head codes, with a placeholder at index 0 and the boundary code at index -1."""
    head_codes = np.concatenate(
        [[BOUNDARY_CODE], lexicon.head["code"].to_numpy(), [BOUNDARY_CODE]]
    )
    return share(
        lexicon.tail.sparkSession, (network.rank_bits, network.parameters, head_codes)
    )


def _train(
    encoded: DataFrame, lexicon: Lexicon, training: TrainingConfig
) -> WindowNetwork:
    network = WindowNetwork.untrained(lexicon.counts, training.seed)
    num_shards = 1 + int(lexicon.counts.sum()) // (
        training.parts * training.shard_words
    )
    for part in range(training.parts):
        sharded = _shard_texts(encoded.filter(f"part = {part}"), num_shards).select(
            "shard", "entries", "beyond_head"
        )
        train_fn = partial(
            _train_replicas,
            shared=_broadcast_model(network, lexicon),
            training=training,
            part=part,
        )
        weighted_sum = sum_over_tasks(sharded, len(network.parameters) + 1, train_fn)
        if weighted_sum[-1]:
            network = WindowNetwork(
                network.rank_bits,
                (weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32),
            )
    return network


def _score_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    rank_bits, parameters, head_codes = shared.value
    network = WindowNetwork(rank_bits, parameters)
    for rows in (
        batch[block]
        for batch in batches
        for block in blocks(batch["entries"], _PACKED_BLOCK_BYTES)
    ):
        codes, offsets = _concat_text_codes(
            zip(rows["entries"].to_pylist(), rows["beyond_head"].to_pylist()),
            head_codes,
        )
        with_counts = rows.select(["doc_id", "spelt_bytes"]).append_column(
            "n_tokens", pa.array(np.diff(offsets) - CONTEXT_RADIUS)
        )
        yield with_counts.append_column(
            "of_codes", pa.array(run_sums(network.log_probabilities(codes), offsets))
        )


def _score_documents(
    encoded: DataFrame, lexicon: Lexicon, network: WindowNetwork
) -> DataFrame:
    schema = f"doc_id {dict(encoded.dtypes)['doc_id']}, spelt_bytes BIGINT, n_tokens BIGINT, of_codes DOUBLE"
    sharded = _shard_texts(encoded, shuffle_partitions(encoded.sparkSession))
    scored = sharded.mapInArrow(
        partial(_score_batches, shared=_broadcast_model(network, lexicon)), schema
    )
    log_prob_expr = "of_codes - zeroifnull(spelt_bytes) * ln(256) AS log_prob"
    return scored.selectExpr("doc_id", "n_tokens", log_prob_expr).selectExpr(
        "*", "exp(-try_divide(log_prob, n_tokens)) AS pseudo_perplexity"
    )


@dataclass(frozen=True, eq=False)
class MaskedLanguageModel:
    """A trained model. ``corpus_scores`` is the result of ``score`` on the training corpus, without re-encoding it."""

    lexicon: Lexicon
    network: WindowNetwork
    corpus_scores: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        training: TrainingConfig = TrainingConfig(),
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> MaskedLanguageModel:
        """Train on all rows without deduplicating them. Empty input produces an untrained model."""
        texts = _select_texts(docs, doc_id, text)
        lexicon = Lexicon.fit(texts, training.lexicon_size)
        encoded = _encode_corpus(texts, lexicon, training.parts)
        network = _train(encoded, lexicon, training)
        return cls(lexicon, network, _score_documents(encoded, lexicon, network))

    def score(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's doc_id, n_tokens, log_prob (natural log, over all words) and pseudo_perplexity (per word).

        Texts are split on ASCII whitespace and never truncated. An out-of-vocabulary word is scored as the unknown
        token plus a per-byte penalty. Null or empty text has log_prob 0 and null perplexity, and very long unknown
        words can make the perplexity infinite. Rows are scored independently, so ids may be null and identical texts
        get identical scores. Other columns are ignored, and empty input produces no rows.
        """
        return _score_documents(
            _encode_corpus(_select_texts(docs, doc_id, text), self.lexicon),
            self.lexicon,
            self.network,
        )
