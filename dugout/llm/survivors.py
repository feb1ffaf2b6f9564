"""Apply deduplication decisions, computed on compact keys, to the full documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, sha2, struct

from dugout.operators.bloom import apply_bloom_filter
from dugout.operators.relational import aggregate
from dugout.sources.scratch import materialize_as_table


def text_digest(text: str | Column) -> Column:
    """Return the lowercase hex SHA-256 of the UTF-8 text, treating null as an empty string."""
    return sha2(coalesce(text, lit("")), 256)


def keep_rows(
    docs: DataFrame, decisions: DataFrame, keep_column: str, doc_id: str, text: str
) -> DataFrame:
    """Return one full row of ``docs`` per ``(doc_id, text_sha256)`` in ``decisions`` where ``keep_column`` is true.

    ``decisions`` has one row per row of ``docs``. Retained rows with a unique id bypass the shuffle via a Bloom filter
    built on the other ids. The remaining rows cannot be identified by id alone, since it may be null or duplicated.
    They are deduplicated on id and text before being shuffled, with the other columns as the tiebreaker.
    """
    decisions = materialize_as_table(
        decisions.select("doc_id", "text_sha256", keep_column)
    )
    id_summary = aggregate(
        decisions, ["doc_id"], f"count(*) = 1 AND every({keep_column}) AS is_clear"
    )
    ids_to_check = materialize_as_table(id_summary.filter("NOT is_clear"))
    rows = docs.select(col(doc_id).alias("doc_id"), struct("*").alias("row"))

    join_key = struct("doc_id", text_digest(col("row")[text]).alias("text_sha256"))
    candidates = apply_bloom_filter(rows, ids_to_check, "doc_id").withColumn(
        "address", join_key
    )
    dedup_window = Window.partitionBy("address").orderBy(
        col("row").dropFields(text).cast("string")
    )
    deduplicated = candidates.withColumn(
        "copy", row_number().over(dedup_window)
    ).filter("copy = 1")
    keys_to_keep = apply_bloom_filter(
        decisions.filter(keep_column), ids_to_check, "doc_id"
    ).selectExpr("(doc_id, text_sha256) AS address")
    retained = deduplicated.join(keys_to_keep, "address", "left_semi")
    return (
        apply_bloom_filter(rows, ids_to_check, "doc_id", rest=True)
        .select("row.*")
        .union(retained.select("row.*"))
    )
