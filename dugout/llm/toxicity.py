"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic text and one on ordinary (non-toxic) text. Every window of a document is
compressed with both, and its *gain* is the number of bytes the toxic dictionary saves over the ordinary one. Gains that
reach a calibrated threshold are aggregated into features for a logistic regression, which produces the score.

A window is a lowercased word padded with a space on each side. Most words in toxic text are ordinary, so the toxic
dictionary is trained only on discriminative windows. The ordinary dictionary is trained mainly on hard negatives:
ordinary windows that the toxic dictionary also compresses. This way an inflected form of a toxic word counts as
evidence, but a shared syllable doesn't.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from dugout.llm.ragged import split_runs, lengths_to_offsets, run_sums
from dugout.llm.texts import (
    TokenizedTexts,
    with_text_metrics,
    as_bytes,
    blocks,
    split_words,
    valid_text,
)
from dugout.llm.training import share
from dugout.operators.relational import aggregate, join_summary
from dugout.sources.scratch import materialize_as_table

# Candidate gain thresholds, in bytes.
THRESHOLDS = (1, 2, 3, 5, 8)

# Maximum window length. Longer tokens, such as those in scripts without spaces, are split.
_WINDOW_CHARACTERS = 32
_FOLDS = 4

# Number of random ordinary windows added to the hard negatives when training the ordinary dictionary.
_PLAIN_WINDOWS = 2000

# Zstandard training fails with too few samples, so small sets are repeated to reach this count.
_MIN_SAMPLES = 256

# Each odd multiplier defines a MinHash permutation of the word trigram hashes. Texts are duplicates if all 16 MinHash
# values match, which happens for one pair in 65,536 at a Jaccard similarity of 0.5.
_MINHASH_MULTIPLIERS = np.array(
    [1, *(xxhash.xxh3_64_intdigest(bytes([n])) | 1 for n in range(15))], np.uint64
).view(np.int64)

# Minimum lift and G statistic for a window to be discriminative of toxic text. Every window in the corpus is tested,
# so the significance level is a strict 1 in 100,000.
_LIFT, _SIGNIFICANT = 8, 19.51

# Zstandard stores a block uncompressed unless compression saves a few bytes. Zero padding ensures that it does.
_PADDING = bytes(24)

# Feature names, windows per segment, and the number of pseudo-segments used to smooth the density, so that a single
# unusual word doesn't flag a short text.
_EVIDENCE = ("gain", "density", "peak")
_STRETCH = 16
_SPARE_STRETCHES = 4
_STEPS_PER_UNIT = 8
_L2_PENALTY = 0.1

# Broadcast up to this many ids (about 25 MB) to avoid shuffling the texts.
_BROADCAST_IDS = 500_000


def _extract_windows(texts: pa.Array) -> TokenizedTexts:
    """Tokenise a block of texts into windows, without the surrounding spaces."""
    words = split_words(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM\pN_]+", " "
    )
    parts = split_words(
        pc.replace_substring_regex(normalised, rf"(\S{{{_WINDOW_CHARACTERS}}})", r"\1 ")
    )
    return TokenizedTexts(parts.distinct, *words.expand(parts.index, parts.offsets))


def compressor(dictionary: bytes) -> Callable[[bytes], int]:
    """Return a function that computes a window's compressed length.

    The dictionary is loaded as raw content because its entropy tables would add noise.
    """
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=4,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=6,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        _PADDING + dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return lambda window: len(compress(b" %b %b" % (window, _PADDING)))


def _train_zstd_dictionary(windows: list[bytes], size: int) -> bytes:
    if not windows:
        return b""
    samples = [b" %b " % window for window in windows] * -(
        -_MIN_SAMPLES // len(windows)
    )
    return zstandard.train_dictionary(
        size, samples, k=32, d=8, f=20, split_point=1.0, steps=1, level=3
    ).as_bytes()


@dataclass(frozen=True)
class CompressionDictionaries:
    ordinary: bytes
    toxic: bytes

    @classmethod
    def train(
        cls, ordinary: list[bytes], toxic: list[bytes], size: int
    ) -> CompressionDictionaries:
        """Train both dictionaries, each of at most ``size`` bytes. The windows must already be in random order."""
        toxic_dictionary = _train_zstd_dictionary(toxic, size)
        toxic_size = compressor(toxic_dictionary)
        baseline_size = compressor(b"")
        hard_negatives = {
            window
            for window in set(ordinary)
            if toxic_size(window) < baseline_size(window)
        }
        ordinary_samples = [
            window for window in ordinary if window in hard_negatives
        ] + ordinary[:_PLAIN_WINDOWS]
        return cls(_train_zstd_dictionary(ordinary_samples, size), toxic_dictionary)

    def evidence(
        self, texts: pa.Array, thresholds: tuple[int, ...]
    ) -> Iterator[np.ndarray]:
        """Yield a feature matrix per threshold, with each text's total gain, gain density and peak segment gain.

        Only windows whose gain reaches the threshold contribute.
        """
        windows, (ordinary_size, toxic_size) = (
            _extract_windows(texts),
            self._compressors,
        )
        gains = np.array(
            [
                ordinary_size(window) - toxic_size(window)
                for window in as_bytes(windows.distinct)
            ],
            np.int32,
        )
        text_indices, _, segment_lengths = split_runs(
            np.diff(windows.offsets), _STRETCH
        )
        smoothed_counts = (
            np.bincount(text_indices, minlength=len(texts)) + _SPARE_STRETCHES
        )
        for threshold in thresholds:
            segment_gains = run_sums(
                (gains * (gains >= threshold))[windows.index],
                lengths_to_offsets(segment_lengths),
            )
            totals = np.bincount(text_indices, segment_gains, len(texts))
            peaks = np.zeros(len(texts))
            np.maximum.at(peaks, text_indices, segment_gains)
            yield np.column_stack([totals, totals / smoothed_counts, peaks])

    @cached_property
    def _compressors(self) -> list[Callable[[bytes], int]]:
        return [compressor(self.ordinary), compressor(self.toxic)]

    def __reduce__(self):
        """Pickle only the dictionaries. Compressors cannot be pickled and are rebuilt lazily."""
        return type(self), (self.ordinary, self.toxic)


def _min_hashes(texts: pa.Array) -> list[tuple[int, ...]]:
    """Return two columns: each text's minimum word trigram hash and a digest of its full MinHash signature.

    Most near-duplicates share the minimum hash, but so may texts with only one phrase in common. The digest
    distinguishes those.
    """

    def compute_minhash(word_hashes: np.ndarray) -> tuple[int, int]:
        word_hashes = np.append(word_hashes, [0, 0])
        trigrams = word_hashes[:-2] + 3 * word_hashes[1:-1] + 5 * word_hashes[2:]
        signature = np.array(
            [
                (trigrams * multiplier).min(initial=2**63 - 1)
                for multiplier in _MINHASH_MULTIPLIERS
            ]
        )
        return signature[0], xxhash.xxh3_64_intdigest(signature.tobytes()) - 2**63

    words = _extract_windows(texts)
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh3_64_digest, as_bytes(words.distinct))), np.int64
    )
    return list(
        zip(*map(compute_minhash, np.split(hashes[words.index], words.offsets[1:-1])))
    )


def _materialize_ids(ids: DataFrame) -> DataFrame:
    """Materialize a narrow table for joining to the texts, with a broadcast hint if it is small enough."""
    ids = materialize_as_table(ids)
    return broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids


def _materialize_examples(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Materialize the labelled texts so that training scans the corpus only once.

    Texts in the same near-duplicate group (``family``) are assigned to the same ``fold``.
    """
    schema = "family BIGINT, signature BIGINT"
    labelled = with_text_metrics(
        texts.join(_materialize_ids(labels), "doc_id"), col("text"), schema, _min_hashes
    )
    fold_expr = f"int(pmod(xxhash64(family), {_FOLDS})) AS fold"
    return materialize_as_table(
        labelled.selectExpr("*", fold_expr, "monotonically_increasing_id() AS row_no")
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per signature and class, choosing the smallest id.

    Uses an anti join so that only the duplicates, which are usually few, are joined to the texts.
    """
    metadata = examples.drop("text")
    canonical = aggregate(
        metadata, ["signature", "toxic"], "min(struct(doc_id, row_no)).row_no AS leader"
    )
    duplicates = (
        join_summary(metadata, canonical, ["signature", "toxic"])
        .filter("row_no != leader")
        .select("row_no")
    )
    return examples.join(_materialize_ids(duplicates), "row_no", "left_anti")


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each block, yield the document frequency of each window per ``cell`` (fold and class)."""
    for rows in (batch[block] for batch in batches for block in blocks(batch["text"])):
        windows = _extract_windows(rows["text"])
        text_indices = np.arange(len(rows)).repeat(np.diff(windows.offsets))
        pairs = pa.table(
            {
                "owner": text_indices,
                "cell": rows["cell"].take(text_indices),
                "window": windows.index,
            }
        )
        distinct_pairs = pairs.group_by(
            pairs.column_names, use_threads=False
        ).aggregate([])
        counts = distinct_pairs.group_by(
            ["cell", "window"], use_threads=False
        ).aggregate([([], "count_all")])
        window_text = pa.chunked_array([windows.distinct]).take(counts["window"])
        yield from pa.table(
            {"cell": counts["cell"], "window": window_text, "docs": counts["count_all"]}
        ).to_batches()


def _training_windows(counts: DataFrame, totals: np.ndarray) -> DataFrame:
    """Select the ordinary and discriminative toxic windows for each ``left_out`` fold and for the full dataset.

    Toxic windows are selected by lift and a log-likelihood ratio test (G-test). ``docs`` is the window's document
    frequency within its class.
    """
    split_exprs = []
    for left_out in range(_FOLDS + 1):
        train_folds = [fold for fold in range(_FOLDS) if fold != left_out]
        ordinary_sum, toxic_sum = (
            " + ".join(f"docs_{2 * fold + toxic}" for fold in train_folds)
            for toxic in (0, 1)
        )
        toxic_share = float(
            (totals[train_folds, 1].sum() + 1) / (totals[train_folds].sum() + 2)
        )
        split_exprs.append(
            f"struct({left_out} AS left_out, {toxic_sum} AS own, {ordinary_sum} AS other, {toxic_share!r}D AS share)"
        )
    rates = counts.selectExpr(
        "window", f"inline(array({', '.join(split_exprs)}))"
    ).selectExpr(
        "*",
        "try_divide(own, own + other) / share own_rate",
        "try_divide(other, own + other) / (1 - share) other_rate",
    )
    g_statistic = "2 * (own * ln(own_rate) + zeroifnull(other * ln(other_rate)))"
    docs_by_class = f"array(other, IF(own_rate >= {_LIFT} * other_rate AND {g_statistic} >= {_SIGNIFICANT}, own, 0))"
    return rates.selectExpr(
        "left_out", "window", f"posexplode({docs_by_class}) AS (toxic, docs)"
    ).filter("docs > 0")


def _train_dictionaries(
    examples: DataFrame, dictionary_bytes: int, sample_windows: int
) -> list[CompressionDictionaries]:
    """Return a dictionary pair per fold, trained on the other folds, followed by a pair trained on all folds."""
    deduplicated = _deduplicate_examples(examples).selectExpr(
        "2 * fold + toxic AS cell", "text"
    )
    cells = range(2 * _FOLDS)
    partial_counts = deduplicated.mapInArrow(
        _count_document_frequencies, "cell INT, window STRING, docs BIGINT"
    )
    sum_exprs = (f"sum(IF(cell = {cell}, docs, 0)) AS docs_{cell}" for cell in cells)
    counts = materialize_as_table(aggregate(partial_counts, ["window"], *sum_exprs))
    totals = np.reshape(
        counts.selectExpr(*(f"zeroifnull(sum(docs_{cell}))" for cell in cells)).first(),
        (_FOLDS, 2),
    )

    windows = _training_windows(counts, totals)
    group_keys = ["left_out", "toxic"]
    rates = broadcast(
        aggregate(
            windows, group_keys, f"least({sample_windows} / sum(docs), 1) AS rate"
        )
    )
    count_expr = (
        f"floor(docs * rate + pmod(xxhash64(window), {2**32}) / {2**32}) AS drawn"
    )
    sample = (
        windows.join(rates, group_keys)
        .selectExpr(*group_keys, "window", count_expr)
        .filter("drawn > 0")
        .toArrow()
    )

    def get_samples(left_out: int, toxic: int) -> list[bytes]:
        subset = sample.filter(
            (pc.field("left_out") == left_out) & (pc.field("toxic") == toxic)
        ).sort_by("window")
        shuffled_indices = np.random.default_rng(0).permutation(
            np.arange(len(subset)).repeat(subset["drawn"])
        )
        return as_bytes(subset["window"].take(shuffled_indices))

    return [
        CompressionDictionaries.train(
            get_samples(fold, 0), get_samples(fold, 1), dictionary_bytes
        )
        for fold in range(_FOLDS + 1)
    ]


def _out_of_fold_features(
    batches: Iterator[pa.RecordBatch], by_fold: Broadcast
) -> Iterator[pa.RecordBatch]:
    fold_batches = (
        batch.filter(pc.equal(batch["fold"], fold))
        for batch in batches
        for fold in batch["fold"].unique()
    )
    for rows in (
        fold_batch[block]
        for fold_batch in fold_batches
        for block in blocks(fold_batch["text"])
    ):
        features = np.concatenate(
            [*by_fold.value[rows["fold"][0].as_py()].evidence(rows["text"], THRESHOLDS)]
        )
        binned = np.rint(np.log1p(features) * _STEPS_PER_UNIT) / _STEPS_PER_UNIT
        labels = np.tile(rows["toxic"].to_numpy(), len(THRESHOLDS))
        yield pa.record_batch(
            [np.repeat(THRESHOLDS, len(rows)), labels, *binned.T],
            ["threshold", "toxic", *_EVIDENCE],
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(histogram: pa.Table) -> tuple[float, np.ndarray]:
    """Fit a logistic regression to a feature histogram. Return the L2-penalised loss and weights, intercept first."""
    features = np.column_stack(
        [np.ones(len(histogram)), *(histogram[name] for name in _EVIDENCE)]
    )
    labels = histogram["toxic"].to_numpy()
    counts = histogram["count"].to_numpy()

    def loss(weights: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + _L2_PENALTY * weights
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        newton_step = np.linalg.solve(hessian, gradient)
        next_weights = min(
            (weights - newton_step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(next_weights) >= loss(weights) * (1 - 1e-9):
            return loss(weights), weights
        weights = next_weights


def _calibrate(
    examples: DataFrame, by_fold: list[CompressionDictionaries]
) -> tuple[int, np.ndarray]:
    """Return the threshold and regression weights with the lowest loss on the out-of-fold features of all examples.

    Spark aggregates the features into a histogram with logarithmic bins, whose size doesn't depend on the row count.
    """
    schema = ", ".join(
        ["threshold BIGINT", "toxic INT", *(f"{name} DOUBLE" for name in _EVIDENCE)]
    )
    features = examples.mapInArrow(
        partial(_out_of_fold_features, by_fold=share(examples.sparkSession, by_fold)),
        schema,
    )
    histogram = features.groupBy(features.columns).count().toArrow()
    if 1 not in histogram["toxic"].to_numpy():
        return THRESHOLDS[0], np.array([-np.inf, *np.zeros(len(_EVIDENCE))])
    histogram = histogram.sort_by([(name, "ascending") for name in features.columns])
    fits = {
        threshold: _fit_logistic_regression(
            histogram.filter(histogram["threshold"].to_numpy() == threshold)
        )
        for threshold in THRESHOLDS
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return best_threshold, fits[best_threshold][1]


@dataclass(frozen=True, eq=False)
class ToxicityClassifier:
    """Compression-based classifier. ``weights`` holds the intercept and one coefficient per log-transformed feature."""

    dictionaries: CompressionDictionaries
    threshold: int
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        dictionary_bytes: int = 65_536,
        sample_windows: int = 200_000,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> ToxicityClassifier:
        """Train on every document that has a row in ``labels`` with ``toxic`` 0 or 1.

        All labelled texts are used for frequency counts and calibration. Each dictionary is limited to
        ``dictionary_bytes`` and trained on a uniform sample of about ``sample_windows`` labelled windows, or on all of
        them if there are fewer.

        Labels with a null id or any other value are ignored, and conflicting labels resolve to toxic. Duplicate texts
        are removed for dictionary training but kept for calibration. Rows with the same id get the same label. Ties
        between thresholds go to the smallest. Null text is treated as empty and other columns are ignored. If there are
        no toxic examples, all scores are 0.
        """
        texts = docs.select(col(doc_id).alias("doc_id"), valid_text(text).alias("text"))
        valid_labels = labels.select(
            col(doc_id).alias("doc_id"), col("toxic").cast("int")
        ).filter("toxic IN (0, 1)")
        examples = _materialize_examples(
            texts, aggregate(valid_labels, ["doc_id"], "max(toxic) AS toxic")
        )
        *by_fold, dictionaries = _train_dictionaries(
            examples, dictionary_bytes, sample_windows
        )
        return cls(dictionaries, *_calibrate(examples, by_fold))

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the probability that the text as a whole is toxic, and ``predicted``, 1 if ``score >= 0.5``.

        Null and empty texts score the same as any text with zero gain. Rows are scored independently, so null ids and
        duplicate rows are allowed. Existing columns with these names are replaced. Empty input gives empty output.
        """
        broadcast_model = share(docs.sparkSession, self)
        scored = with_text_metrics(
            docs,
            valid_text(text),
            "score DOUBLE",
            lambda texts: [broadcast_model.value.scores(texts)],
        )
        return scored.withColumn("predicted", expr("int(score >= 0.5)"))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity score of each text. Runs inside a Spark task."""
        (features,) = self.dictionaries.evidence(texts, (self.threshold,))
        return _sigmoid(self.weights[0] + np.log1p(features) @ self.weights[1:])
