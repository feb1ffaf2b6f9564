"""Exact top-k search by inner product over a bit-sliced index.

The index is a table of *blocks*. A block holds several thousand rows sorted by id, and for every dimension one bitmap
per bit of its quantised values. A query's scores for a whole block are summed from those bitmaps, and its top rows are
selected by scanning from the most significant slice downward, without row-by-row comparisons.

A search partitions the blocks into shards and the queries into groups, both of bounded size. Each (shard, group) pair
runs as one task, and only ``k`` rows per query and shard are passed to the final ranking.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dugout.llm import bit_slices
from dugout.llm.quantised import as_padded_matrix, quantise_embeddings
from dugout.llm.ragged import concat_ranges
from dugout.operators.ranking import top_per_key
from dugout.session import compute_partitions
from dugout.sources.scratch import materialize_as_table, new_scratch_path

_BLOCK_SCHEMA = "ids ARRAY<BIGINT>, lows ARRAY<BIGINT>, slices BINARY"
_INDEX_SCHEMA = f"{_BLOCK_SCHEMA}, bytes BIGINT, block_no BIGINT, scale INT"
_HITS_SCHEMA = "query_no BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT"

# Per-task size limits: bytes per index shard, and vector elements plus result slots per query group.
_SHARD_BYTES = 32 * 2**20
_GROUP_NUMBERS = 2**21

# Queries are scored in batches whose bitmaps total this many words, so that the running sum fits in the CPU cache.
_WORDS_PER_CHUNK = 1024

# A prime, so that the blocks of consecutive tasks fall into different shards.
_TASK_STRIDE = 1_000_003


def _build_index_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Build bit-sliced blocks, storing values as non-negative offsets from ``lows``, the per-dimension minimums."""
    for batch in batches:
        for start in range(0, len(batch), block_rows):
            rows = batch.slice(start, block_rows).sort_by("vec_id")
            vectors = as_padded_matrix(rows["vector"], 1)
            lows = vectors.min(axis=0)
            slices = bit_slices.to_bit_slices((vectors - lows).T).tobytes()
            yield pa.record_batch(
                {"ids": [rows["vec_id"].to_numpy()], "lows": [lows], "slices": [slices]}
            )


class _Block:
    """An index block deserialised for searching within a task."""

    def __init__(
        self, ids: pa.ListScalar, lows: pa.ListScalar, slices: pa.BinaryScalar
    ):
        self.ids = ids.values.to_numpy()
        self.lows = lows.values.to_numpy()
        self.everyone = bit_slices.pack_bitmaps(np.ones(len(self.ids), bool))
        self.attributes = np.frombuffer(slices.as_py(), bit_slices.WORD_DTYPE).reshape(
            -1, len(self.lows), len(self.everyone)
        )
        self.highs = self.lows + (2 ** len(self.attributes) - 1)

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield this block's top ``k`` hits per query, as (3, n) arrays of query index, vector id and score."""
        batch_size = 1 + _WORDS_PER_CHUNK // len(self.everyone)
        num_dims = len(self.lows)
        queries = np.pad(
            queries[:, :num_dims], [(0, 0), (0, max(num_dims - queries.shape[1], 0))]
        )
        if (
            np.abs(queries) @ (np.abs(self.lows) + np.abs(self.highs)).astype(float)
        ).max() >= 2.0**62:
            raise ValueError("scores could exceed 64 bits; choose a smaller scale")
        subset_sums = bit_slices.SubsetSums.for_queries(self.attributes, len(queries))
        base_scores = queries @ self.lows
        for start in range(0, len(queries), batch_size):
            sums, bias = subset_sums.weighted(queries[start : start + batch_size])
            query_indices, row_indices, biased_scores = bit_slices.select_top_k(
                sums, self._others(query_ids[start : start + batch_size]), k
            )
            scores = (biased_scores - bias % 2**64).view(np.int64) + base_scores[
                start + query_indices
            ]
            yield np.stack([start + query_indices, self.ids[row_indices], scores])

    def _others(self, query_ids: np.ndarray) -> np.ndarray:
        """Return a bitmap of candidate rows for each query, excluding rows with the query's own id."""
        starts = self.ids.searchsorted(query_ids)
        counts = self.ids.searchsorted(query_ids, "right") - starts
        candidates = np.tile(self.everyone, (len(query_ids), 1))
        self_matches = concat_ranges(starts, counts)
        word_indices = np.repeat(np.arange(len(query_ids)), counts), self_matches // 64
        np.bitwise_xor.at(
            candidates,
            word_indices,
            1 << (self_matches % 64).astype(bit_slices.WORD_DTYPE),
        )
        return candidates


def _search_shard(blocks: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return a shard's top ``k`` rows for each query in a group."""
    hits = np.zeros((3, 0), np.int64)
    query_ids = queries["query_id"].to_numpy()
    vectors = as_padded_matrix(queries["vector"])
    for block in (
        map(_Block, blocks["ids"], blocks["lows"], blocks["slices"])
        if len(queries)
        else ()
    ):
        query_indices, ids, scores = hits = np.hstack(
            [hits, *block.best(query_ids, vectors, k)]
        )
        hits = hits[:, np.lexsort([ids, -scores, query_indices])]
        hits = hits[
            :, np.arange(len(query_indices)) - hits[0].searchsorted(hits[0]) < k
        ]
    query_keys = queries.select(["query_no", "query_id"]).take(hits[0])
    return query_keys.append_column("vec_id", pa.array(hits[1])).append_column(
        "score", pa.array(hits[2])
    )


@dataclass(frozen=True)
class BitSlicedIndex:
    """A persisted index. Each block records the ``scale`` of its vectors, so queries are quantised the same way."""

    blocks: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        path: str | None = None,
        scale: int = 64,
        block_rows: int = 10_000,
        vec_id: str = "vec_id",
        vector: str = "embedding",
    ) -> BitSlicedIndex:
        """Build the index in one pass without a shuffle, quantising elements to integer multiples of ``1 / scale``.

        ``path`` is a new Parquet directory, by default in the shared scratch space. A row is skipped if its id or
        vector is null, or if any element is null or not finite. Other columns are ignored.
        """
        vectors = _prepare_vectors(embeddings, scale, vec_id, vector)
        path = path or new_scratch_path(embeddings.sparkSession, "bit-sliced-index")
        # Salt block numbers with a hash of the path, or the first blocks of many small indexes would share a shard.
        first_block_expr = (
            f"{zlib.crc32(path.encode())}L + spark_partition_id() * {_TASK_STRIDE}L"
        )
        blocks = vectors.mapInArrow(
            lambda batches: _build_index_blocks(batches, block_rows), _BLOCK_SCHEMA
        ).selectExpr(
            "*",
            "length(slices) + 8L * (size(ids) + size(lows)) AS bytes",
            f"{first_block_expr} + monotonically_increasing_id() % {2**33} AS block_no",
            f"{scale} AS scale",
        )
        blocks.write.parquet(path)
        return cls.load(embeddings.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, *paths: str) -> BitSlicedIndex:
        """Load indexes built with the same scale as a single index, so adding rows never rebuilds existing blocks."""
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(*paths))

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        vec_id: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return up to ``k`` rows per query with the highest inner product, as query_id, rank, vec_id and score.

        Scores are exact, and ties always go to the smaller id. Rows with the query's own id are excluded. Duplicate
        index rows are ranked separately, and duplicate queries each get their own ranking. Shorter vectors are
        zero-padded. A query that ``build`` would skip returns no rows, and neither does an empty index.
        """
        if k < 1:
            raise ValueError("k must be positive")
        spark = queries.sparkSession
        index_stats = self.blocks.selectExpr(
            "count(*)", "sum(bytes)", "min(scale)", "max(scale)"
        )
        block_count, index_bytes, min_scale, scale = index_stats.first()
        if min_scale != scale:
            raise ValueError(
                f"scores at the scales {min_scale} and {scale} cannot be ranked together"
            )
        query_vectors = _prepare_vectors(
            queries, scale or 1, vec_id, vector
        ).withColumnRenamed("vec_id", "query_id")
        numbered_queries = materialize_as_table(
            query_vectors.selectExpr("*", "monotonically_increasing_id() AS query_no")
        )
        (total_query_size,) = numbered_queries.selectExpr(
            f"count(*) * (zeroifnull(max(size(vector))) + {k})"
        ).first()

        # Each side is replicated once per partition of the other, so split no further than needed to use every core.
        target_tasks = compute_partitions(spark)
        num_shards = max(
            math.ceil((index_bytes or 1) / _SHARD_BYTES),
            min(block_count, math.isqrt(target_tasks)),
        )
        num_groups = max(
            math.ceil(total_query_size / _GROUP_NUMBERS),
            math.ceil(target_tasks / num_shards),
        )
        block_cells_expr = f"sequence(block_no % {num_shards}, {num_shards * num_groups - 1}, {num_shards})"
        first_cell_expr = f"pmod(xxhash64(query_no), {num_groups}) * {num_shards}"
        query_cells_expr = (
            f"sequence({first_cell_expr}, {first_cell_expr} + {num_shards - 1})"
        )

        def replicate_to_cells(df: DataFrame, cells_expr: str):
            replicated = df.selectExpr(
                "*", f"explode(CAST({cells_expr} AS ARRAY<INT>)) AS cell"
            )
            return replicated.repartitionById(num_shards * num_groups, "cell").groupBy(
                "cell"
            )

        cogrouped = replicate_to_cells(self.blocks, block_cells_expr).cogroup(
            replicate_to_cells(numbered_queries, query_cells_expr)
        )
        hits = cogrouped.applyInArrow(
            lambda blocks, query_group: _search_shard(blocks, query_group, k),
            _HITS_SCHEMA,
        )
        ranked = top_per_key(hits, ["query_no"], "score DESC, vec_id", k, "rank")
        return ranked.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(
    embeddings: DataFrame, scale: int, vec_id: str, vector: str
) -> DataFrame:
    vectors = quantise_embeddings(embeddings, scale, vec_id, vector).filter(
        "vec_id IS NOT NULL"
    )
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "vector")
