"""Build packed training sequences from raw documents: ``python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage, which is materialized
as Parquet. All stages except the last preserve their input columns, regardless of column names. Text is never
truncated, ids may be null or duplicated, and every stage supports empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from dugout.llm import queries
from dugout.llm.exact_dedup import drop_exact_duplicates
from dugout.llm.packing import assemble_sequences
from dugout.llm.simhash import drop_near_duplicates
from dugout.session import build_session
from dugout.sources.scratch import new_scratch_path
from dugout.sources.snapshots import Snapshot

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, since executors buffer each batch several times off-heap."""
    spark.conf.set(_BATCH_BYTES, 4 * 2**20)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts it cannot confidently classify.

    Texts that are null, empty or contain no letters are dropped. Unlabelled documents are classified by their text
    like any other, and duplicate rows are kept or dropped together. If no document has a label, the result is empty.
    """
    _set_arrow_batch_size(spark)
    return queries.fit_default_language_identifier(docs).keep_identified(docs)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per SimHash near-duplicate cluster. Texts without words form one cluster."""
    _set_arrow_batch_size(spark)
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its weighted share of the word count."""
    return queries.build_default_mixer(docs).mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, including duplicates, and pack their chunks into sequences. Null text yields only EOS."""
    _set_arrow_batch_size(spark)
    return queries.pack_with_defaults(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("simhash_near_dedup", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def put_together(spark: SparkSession, pieces: DataFrame, sf_dir: str) -> DataFrame:
    """Assemble the packed chunks from the last stage into one row per training sequence."""
    return assemble_sequences(pieces)


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``, write each output to ``output_dir`` by stage name, and return the packed chunks.

    The assembled sequences are also written to ``sequences``, and the session configuration is restored on exit.

    A rerun overwrites the output tables. With ``resume``, stages completed by an interrupted run on the same input
    directory are skipped. A stage counts as complete only if its upstream snapshot version is unchanged.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    upstream_version = str(sf_dir)
    original_batch_bytes = spark.conf.get(_BATCH_BYTES)
    stage_outputs = {}
    try:
        for name, stage in [*STAGES, ("sequences", put_together)]:
            snapshot = Snapshot(spark, output_dir, name)
            if not (resume and snapshot.version(upstream_version)):
                snapshot.replace(stage(spark, docs, sf_dir), upstream_version)
            stage_outputs[name] = docs = snapshot.read()
            upstream_version = snapshot.version()
    finally:
        spark.conf.set(_BATCH_BYTES, original_batch_bytes)
    return stage_outputs[STAGES[-1][0]]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder with documents.parquet")
    parser.add_argument("output_dir", help="folder for the tables of the stages")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run finished",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir, arguments.resume)
