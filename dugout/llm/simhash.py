"""Near-duplicate detection with SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within a given Hamming distance exactly when their Hamming balls of half that radius share a
variant. Each distinct fingerprint therefore emits its ball (2,081 variants for a distance of 4), and equal variants
are shuffled to the same partition.

The shuffle key is the variant XOR-folded to fewer bits. Variants of one fingerprint that share a key are shuffled as a
single record and expanded afterwards, which shuffles a fifteenth of the rows and finds the same collisions.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, shiftrightunsigned

from dugout.llm.components import connected_components
from dugout.llm.ragged import concat_ranges
from dugout.llm.survivors import keep_rows, text_digest
from dugout.llm.texts import with_text_metrics, as_bytes, valid_text
from dugout.operators.relational import aggregate, join_summary
from dugout.session import shuffle_partitions
from dugout.sources.scratch import materialize_as_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_KEY_WIDTHS = (16, 22, 32, 64)
_VARIANTS_PER_KEY = 2_000_000
_RECORDS_PER_TASK = 5_000_000


def _fingerprint(text: bytes, shingle_words: int) -> np.int64:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null texts and texts with no words have fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.array(
                [
                    _fingerprint(text_bytes, shingle_words)
                    for text_bytes in as_bytes(texts)
                ],
                np.int64,
            )
        ]

    return with_text_metrics(
        docs, valid_text(text), "fingerprint BIGINT", compute_fingerprints
    )


def _hamming_ball(radius: int) -> np.ndarray:
    """Return all 64-bit XOR masks with at most ``radius`` bits set."""
    bit_combinations = (
        bits for count in range(radius + 1) for bits in combinations(range(64), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )


def _xor_fold(values: np.ndarray, width: int) -> np.ndarray:
    return reduce(
        np.bitwise_xor, (values >> shift for shift in range(0, 64, width))
    ) & (2**width - 1)


def _folded_fingerprint(width: int) -> Column:
    folded = reduce(
        Column.bitwiseXOR,
        (shiftrightunsigned("fingerprint", shift) for shift in range(0, 64, width)),
    )
    return folded.bitwiseAND(shiftrightunsigned(lit(-1).cast("long"), 64 - width))


def _choose_key_width(
    fingerprints: DataFrame, ball_size: int, variants_per_key: int
) -> int:
    """Return the smallest key width that guarantees at most ``variants_per_key`` variants for any key.

    Wider keys reduce skew. Each mask maps just one folded fingerprint to a given key, so the largest bucket of folded
    fingerprints bounds every key's load.
    """
    for width in _KEY_WIDTHS[:-1]:
        max_bucket_size = (
            fingerprints.groupBy(_folded_fingerprint(width))
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        if (max_bucket_size or 0) * ball_size <= variants_per_key:
            return width
    return _KEY_WIDTHS[-1]


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch key-sorted records into (2, n) arrays of keys and fingerprints, so that no key spans two batches."""
    buffer = np.empty((2, 0), np.uint64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [column.to_numpy().view(np.uint64) for column in batch.columns]]
        )
        last_key_start = np.argmax(buffer[0] == buffer[0, -1])
        yield buffer[:, :last_key_start]
        buffer = buffer[:, last_key_start:]
    yield buffer


def _colliding_pairs(
    variants: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Pair fingerprints that share a variant with a hub: the smallest of them within half the distance of the variant.

    Two fingerprints share many variants, so pairs are deduplicated by emitting them only at their midpoint: the variant
    obtained by flipping the lower half of the differing bits in the smaller fingerprint. If a third fingerprint is the
    hub there, both are within ``max_distance`` of that smaller hub, and by induction still end up connected.
    """
    order = np.argsort(variants)
    duplicate_positions = np.flatnonzero(np.diff(variants[order]) == 0)
    collision_indices = order[np.union1d(duplicate_positions, duplicate_positions + 1)]
    variants, fingerprints = (
        variants[collision_indices],
        fingerprints[collision_indices],
    )
    flips = variants ^ fingerprints
    _, starts, group_ids = np.unique(variants, return_index=True, return_inverse=True)
    hub_candidates = np.where(
        np.bitwise_count(flips) <= max_distance // 2,
        fingerprints,
        np.iinfo(np.uint64).max,
    )
    hubs = np.minimum.reduceat(hub_candidates, starts)[group_ids]
    hub_flips = variants ^ hubs
    is_midpoint = (hub_flips < flips & -flips) & (
        np.bitwise_count(hub_flips) == np.bitwise_count(hubs ^ fingerprints) // 2
    )
    return [
        side[is_midpoint & (hubs < fingerprints)].view(np.int64)
        for side in (hubs, fingerprints)
    ]


def _find_links_in_partition(
    batches: Iterator[pa.RecordBatch], max_distance: int, width: int
) -> Iterator[pa.RecordBatch]:
    ball = _hamming_ball((max_distance + 1) // 2)
    ball = ball[np.argsort(_xor_fold(ball, width))]
    folded_ball = _xor_fold(ball, width)
    for keys, fingerprints in _rebatch_by_key(batches):
        folded_masks = keys ^ _xor_fold(fingerprints, width)
        starts = np.searchsorted(folded_ball, folded_masks)
        counts = np.searchsorted(folded_ball, folded_masks, side="right") - starts
        sources = np.repeat(fingerprints, counts)
        yield pa.record_batch(
            _colliding_pairs(
                sources ^ ball[concat_ranges(starts, counts)], sources, max_distance
            ),
            ["a", "b"],
        )


def fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    variants_per_key: int = _VARIANTS_PER_KEY,
) -> DataFrame:
    """Return verified edges ``(a, b)`` between the distinct ``fingerprint`` values of a materialised table.

    The edges give the same connected components as all pairs within ``max_distance`` bits, without enumerating every
    pair in a dense cluster. ``variants_per_key`` bounds task memory and does not affect the result.
    """
    ball = _hamming_ball((max_distance + 1) // 2)
    width = _choose_key_width(fingerprints, len(ball), variants_per_key)
    folded_masks = np.unique(_xor_fold(ball, width)).view(np.int64)
    num_partitions = max(
        shuffle_partitions(fingerprints.sparkSession),
        fingerprints.count() * len(folded_masks) // _RECORDS_PER_TASK,
    )
    return (
        fingerprints.select("fingerprint", explode(lit(folded_masks)).alias("route"))
        .select(
            _folded_fingerprint(width).bitwiseXOR(col("route")).alias("variant_key"),
            "fingerprint",
        )
        .repartition(num_partitions, "variant_key")
        .sortWithinPartitions("variant_key")
        .mapInArrow(
            partial(_find_links_in_partition, max_distance=max_distance, width=width),
            "a BIGINT, b BIGINT",
        )
        .filter(f"bit_count(a ^ b) <= {max_distance}")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, text_sha256, fingerprint, component_id and leads for each row.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. component_id is the smallest id in the
    connected component, and leads flags the component's representative id and text. Exact duplicates share a
    fingerprint, which is searched only once.

    Texts are never truncated. Null texts and texts with no words have fingerprint zero, which links like any other.
    Null ids sort last, and ties on id go to the smaller digest. Duplicate rows each get the same result. Other columns
    are ignored, and empty input returns no rows.
    """
    fingerprinted_docs = with_fingerprints(
        docs.select(col(doc_id).alias("doc_id"), col(text).alias("text")), shingle_words
    )
    doc_hashes = materialize_as_table(
        fingerprinted_docs.select(
            "doc_id", text_digest("text").alias("text_sha256"), "fingerprint"
        )
    )
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, text_sha256)"
    distinct_fingerprints = materialize_as_table(
        aggregate(doc_hashes, ["fingerprint"], f"min({sort_key}) AS first")
    )
    roots = connected_components(
        fingerprint_links(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = join_summary(
        components, aggregate(components, ["root"], "min(first) AS leader"), ["root"]
    )
    return doc_hashes.join(
        representatives.select("fingerprint", "leader"), "fingerprint"
    ).selectExpr(
        "doc_id",
        "text_sha256",
        "fingerprint",
        "leader.doc_id AS component_id",
        f"{sort_key} = leader AS leads",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: the one with the smallest id, with all columns."""
    return keep_rows(
        docs,
        find_near_duplicates(docs, shingle_words, max_distance, doc_id, text),
        "leads",
        doc_id,
        text,
    )
