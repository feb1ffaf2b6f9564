"""Run the corpus operators with their production settings on the full tables in a data directory."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from dugout.llm import quality
from dugout.llm.exact_dedup import find_exact_duplicates
from dugout.llm.language import LanguageIdentifier, read_vocabulary
from dugout.llm.merkle import (
    DOCUMENT_FIELDS,
    MerkleTrees,
    leaf_digest,
    proof_digest,
    verify_proofs,
)
from dugout.llm.mixing import SourceMixer, source_names
from dugout.llm.packing import pack_documents
from dugout.llm.pseudo_likelihood import MaskedLanguageModel
from dugout.llm.simhash import find_near_duplicates
from dugout.llm.top_k import BitSlicedIndex
from dugout.llm.toxicity import ToxicityClassifier
from dugout.llm.warc import Archive
from dugout.llm.whitening import Whitener
from dugout.sources.scratch import new_scratch_path

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (1, 2, 3)
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
MANIFEST_TREES = MerkleTrees(fan_out=3)
WHITENING_SCALE, WHITENED_COMPONENTS = 256, 4
SEARCH_SCALE, NEIGHBOURS, QUERY_EVERY = 64, 20, 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of doc_id as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def fit_default_language_identifier(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> LanguageIdentifier:
    """Fit a language identifier on ``docs`` using the subword tokens of a public multilingual vocabulary."""
    return LanguageIdentifier.fit(
        docs, read_vocabulary(get_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir))
    )


def build_default_mixer(docs: DataFrame) -> SourceMixer:
    """Build a mixer with weights cycling 1, 2, 3 in source name order and a word budget equal to the corpus size."""
    return SourceMixer(
        dict(zip(source_names(docs), cycle(SOURCE_WEIGHTS))), share=1.0, max_copies=3
    )


def pack_with_defaults(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences and add a CRC-32 checksum of each piece's token ids."""
    pieces = pack_documents(
        docs,
        get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One fifth, flagged ``held_out``, have their labels excluded from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(0, 5)
    classifier = ToxicityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return classifier.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_predictions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. One quarter, flagged ``held_out``, are excluded from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(2, 4)
    identifier = fit_default_language_identifier(docs.filter(~held_out), tokenizer_dir)
    return identifier.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on all documents."""
    return MaskedLanguageModel.fit(
        read_table(spark, data_dir, "documents")
    ).corpus_scores


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 4.
    """
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest id and the size of each document's exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a new archive with deduplicated payloads, then read back each page's record metadata."""
    archive = Archive(spark, output_dir or new_scratch_path(spark, "archive"))
    archive.write(read_table(spark, data_dir, "pages"), min_revisit_bytes=0)
    return archive.pages().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quality ledger and evaluate every document against the base and web policies."""
    ledger = quality.write_ledger(read_table(spark, data_dir, "documents"), output_dir)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.apply_policy(ledger, quality.WEB).select(
        "doc_id",
        *metric_cols,
        quality.BASE.rejects().alias("base_failed"),
        "kept",
        "failure_bits",
        "policy",
    )


def quality_ablations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each policy and quality rule, count the documents that fail the rule and those recovered by removing it."""
    return quality.rule_ablations(
        quality.write_ledger(read_table(spark, data_dir, "documents"), output_dir)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix that approximates each source's weighted target."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return (
        build_default_mixer(docs)
        .plan(docs)
        .select(
            "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_with_defaults(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Merkle manifest, with each document's leaf, source subroot, root and inclusion proof."""
    return MANIFEST_TREES.manifest(read_table(spark, data_dir, "documents"))


def audit_received_texts(docs: DataFrame, received_col: str) -> DataFrame:
    """Build the manifest of ``docs`` with proof digests, and verify each proof against the text in ``received_col``."""
    claimed_leaf = leaf_digest(
        [received_col if field == "text" else field for field in DOCUMENT_FIELDS]
    )
    return verify_proofs(
        MANIFEST_TREES.manifest(docs, claimed=claimed_leaf), "claimed"
    ).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest().alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's top four whitened components, their explained variance ratios and the whitening error.

    ``n`` is the number of distinct vectors. ``deviation`` is ``n`` squared times the squared distance from their mean,
    or null on 64-bit overflow. ``exact_deviation`` always holds the full value as a string.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    whitener = Whitener.fit(embeddings, WHITENED_COMPONENTS, WHITENING_SCALE)
    exploded = whitener.transform(embeddings).selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (axis, value)"
    )
    return exploded.select(
        "vec_id",
        (col("axis") + 1).alias("component"),
        lit(whitener.components.centre.rows).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        col("value").alias("whitened"),
        lit(whitener.components.explained)[col("axis")].alias("explained"),
        lit(whitener.identity_error()).alias("identity_error"),
        col("deviation").cast("string").alias("exact_deviation"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all embeddings and, for each id divisible by 20, find the top 20 other vectors by inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = BitSlicedIndex.build(embeddings, output_dir, SEARCH_SCALE)
    return index.search(embeddings.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS)
