"""Exact deduplication by content-defined chunking, using only Spark SQL functions.

Texts are split at content-defined boundaries. Each distinct chunk gets an id that is checked for collisions against the
chunk bytes, so two texts are equal if and only if their recipes (ordered lists of chunk ids) are equal. Only the
collision check shuffles text, once and in small chunks, after map-side deduplication. All later steps operate on
recipes, which are about 1% of the size.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract_all,
    replace,
    sha2,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from dugout.llm.survivors import keep_rows, text_digest
from dugout.operators.relational import aggregate, join_summary
from dugout.sources.scratch import materialize_as_table

CHUNK_BYTES = 2048

# A chunk may end after a full stop or a line break, or after 1,024 characters without either.
_SEGMENT_PATTERN = r"(?s)[^.\n]{0,1023}+.?"
_SALTS = 64

# Chunk boundaries are marked inline. Existing NUL characters are temporarily escaped so they aren't read as delimiters.
_NUL, _ESCAPED_NUL, _CUT = "\0", "\0n", "\0c"


class ChunkStore(NamedTuple):
    """Distinct ``chunks`` (chunk_id, chunk) and ``recipes`` (doc_id, text_sha256, recipe), one recipe per input row."""

    chunks: DataFrame
    recipes: DataFrame


def _chunk_documents(
    docs: DataFrame, doc_id: str, text: str, chunk_bytes: int
) -> DataFrame:
    """Split texts into chunks. A segment's hash decides if it ends a chunk, with probability proportional to length."""

    def mark_boundary(segment: Column) -> Column:
        is_boundary = pmod(xxhash64(segment), chunk_bytes) < octet_length(segment)
        return concat(
            replace(segment, lit(_NUL), lit(_ESCAPED_NUL)),
            when(is_boundary, _CUT).otherwise(""),
        )

    segments = regexp_extract_all(coalesce(text, lit("")), lit(_SEGMENT_PATTERN), 0)
    escaped_chunks = array_remove(
        split(concat_ws("", transform(segments, mark_boundary)), _CUT), ""
    )
    chunks = transform(
        escaped_chunks, lambda chunk: replace(chunk, lit(_ESCAPED_NUL), lit(_NUL))
    )
    return docs.select(
        col(doc_id).alias("doc_id"),
        text_digest(text).alias("text_sha256"),
        chunks.alias("chunks"),
    )


def build_chunk_store(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    id_bytes: int = 16,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ChunkStore:
    """Return the distinct chunks, about ``chunk_bytes`` each, and the recipe that reconstructs each row's text.

    A chunk id is the first ``id_bytes`` bytes of a salted digest. Ids are accepted only after comparing chunk contents
    confirms there are no collisions; otherwise the next salt is tried. Null and empty texts have an empty recipe.
    """
    chunked_docs_df = _chunk_documents(docs, doc_id, text, chunk_bytes)
    distinct_chunks_df = (
        chunked_docs_df.select(explode_outer("chunks").alias("chunk"))
        .dropna()
        .distinct()
    )
    for salt in range(_SALTS):

        def hash_chunk(chunk: Column) -> Column:
            return unhex(
                sha2(concat(lit(f"{salt}:"), chunk), 256).substr(1, 2 * id_bytes)
            )

        chunks_df = distinct_chunks_df.select(
            hash_chunk(col("chunk")).alias("chunk_id"), "chunk"
        )
        if chunks_df.groupBy("chunk_id").count().filter("count > 1").count() == 0:
            recipe = transform("chunks", hash_chunk).alias("recipe")
            return ChunkStore(
                chunks_df, chunked_docs_df.select("doc_id", "text_sha256", recipe)
            )
    raise ValueError(
        f"identifiers of {id_bytes} bytes are too short to tell these chunks apart"
    )


def group_recipes(recipes_df: DataFrame) -> DataFrame:
    """Group a chunk store's identical recipes to produce the output of ``find_exact_duplicates``."""
    indexed_df = materialize_as_table(
        recipes_df.withColumn("row_no", monotonically_increasing_id())
    )
    groups_df = aggregate(
        indexed_df,
        ["recipe"],
        "max(struct(doc_id, row_no)) AS keeper",
        "count(*) AS group_size",
    )
    return join_summary(indexed_df, groups_df, ["recipe"]).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row_no = keeper.row_no AS kept",
        "text_sha256",
    )


def find_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 per row. Among identical texts, the largest id is kept.

    Null text is treated as empty, and texts of any length are compared in full. A null id ranks below all others.
    Duplicate rows are each counted and returned, and exactly one row per group is marked as kept, even if ids tie.
    Other columns are ignored, and empty input produces no rows.
    """
    return group_recipes(
        build_chunk_store(docs, chunk_bytes, doc_id=doc_id, text=text).recipes
    )


def drop_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    return keep_rows(
        docs,
        find_exact_duplicates(docs, chunk_bytes, doc_id, text),
        "kept",
        doc_id,
        text,
    )
