"""Language identification with unigram models marginalised over segmentations.

All languages share a fixed subword vocabulary, and each has its own token probabilities. The likelihood of a text is
the sum over all of its segmentations (Kudo, "Subword Regularization", 2018). Tokens never cross word boundaries, so
the sum factorises over words: training runs on a word count table, and inference scores each distinct word once.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from dugout.llm.segmentation import Vocabulary
from dugout.llm.texts import (
    TokenizedTexts,
    with_text_metrics,
    blocks,
    split_words,
    valid_text,
)
from dugout.llm.training import share, sum_over_tasks
from dugout.operators.relational import aggregate
from dugout.sources.scratch import materialize_as_table

UNDETERMINED = "und"

# Smoothing weights for the mean distribution across languages and for the uniform distribution, respectively.
_BORROWED, _UNIFORM = 0.01, 0.001

# How far a text's log-likelihood per byte may fall below its language's mean, in word-level standard deviations:
# a fixed margin for topic and style, plus a sampling noise margin that shrinks with the square root of the word count.
_MARGIN, _CHANCE_MARGIN = 2, 3


def read_vocabulary(path: str) -> Vocabulary:
    """Load a tiktoken rank file, keeping only the tokens that can occur in a word of lowercase letters."""
    tokens = (
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    )
    return Vocabulary(
        token for token in tokens if re.fullmatch(rb" ?[a-z\x80-\xff]+", token)
    )


def _extract_letter_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of letters, including their combining marks."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"^\PL+|[^\pL\pM]\PL*", " "
    )
    letter_runs = split_words(normalized)
    return TokenizedTexts(
        letter_runs.distinct, *words.expand(letter_runs.index, letter_runs.offsets)
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for words in (
                _extract_letter_words(texts[block]) for block in blocks(texts)
            ):
                lang_ids = np.full(
                    len(words.distinct), languages.index(lang.as_py()), np.int32
                )
                yield pa.record_batch(
                    {
                        "language": lang_ids,
                        "word": words.distinct,
                        "count": words.counts(),
                    }
                )


def _expected_counts(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> np.ndarray:
    model = shared.value
    expected = np.zeros(model.probabilities.shape)
    for batch in batches:
        counts = batch["count"].to_numpy()
        lang_ids = batch["language"].to_numpy()
        expected += model.vocabulary.expected_counts(
            batch["word"], counts, lang_ids, model.probabilities
        )
    return expected.ravel()


def _word_byte_lengths(words: pa.Array) -> np.ndarray:
    """Return the length of each word in bytes, plus one for its leading space."""
    return pc.binary_length(words).to_numpy() + 1


def _fit_moments(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> np.ndarray:
    """Return each language's byte-weighted count, sum and sum of squares of word log-likelihood per byte."""
    model = shared.value
    moments = np.zeros((3, len(model.languages)))
    for batch in batches:
        sizes = _word_byte_lengths(batch["word"])
        lang_ids = batch["language"].to_numpy()
        log_probs = model.vocabulary.log_likelihoods(
            batch["word"], model.probabilities
        )[np.arange(len(batch)), lang_ids]
        for power, sums in enumerate(moments):
            sums += np.bincount(
                lang_ids,
                batch["count"].to_numpy() * sizes * (log_probs / sizes) ** power,
                len(sums),
            )
    return moments.ravel()


def _smooth_probabilities(expected_counts: np.ndarray) -> np.ndarray:
    unsmoothed = expected_counts / np.maximum(expected_counts.sum(axis=0), 1)
    smoothed = (
        unsmoothed
        + _BORROWED * unsmoothed.mean(axis=1, keepdims=True)
        + _UNIFORM / len(unsmoothed)
    )
    return smoothed / smoothed.sum(axis=0)


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """Unigram language classifier. ``probabilities`` has one row per vocabulary token and one column per language.

    ``fit_means`` and ``fit_deviations`` hold the mean and standard deviation of the log-likelihood per byte of each
    language's training words.
    """

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    documents: np.ndarray
    probabilities: np.ndarray
    fit_means: np.ndarray | None = None
    fit_deviations: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        iterations: int = 3,
        max_languages: int = 256,
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> LanguageIdentifier:
        """Train by expectation maximisation on all words of rows with a non-null language. Rows are not deduplicated.

        ``max_languages`` limits the model size; exceeding it raises ``ValueError``.
        """
        labelled_df = docs.select(
            col(lang_col).alias("lang"), valid_text(text_col).alias("text")
        ).filter("lang IS NOT NULL")
        doc_counts = dict(
            labelled_df.groupBy("lang")
            .count()
            .orderBy("lang")
            .limit(max_languages + 1)
            .collect()
        )
        if len(doc_counts) > max_languages:
            raise ValueError(f"the documents have more than {max_languages} languages")
        shape = len(vocabulary.pieces), len(doc_counts)
        build_model = partial(
            cls, vocabulary, tuple(doc_counts), np.array(list(doc_counts.values()))
        )
        probabilities = np.full(shape, 1 / shape[0])
        if not doc_counts:
            return build_model(probabilities)

        partial_counts_df = labelled_df.mapInArrow(
            partial(_count_words, languages=tuple(doc_counts)),
            "language INT, word STRING, count BIGINT",
        )
        counts_df = materialize_as_table(
            aggregate(partial_counts_df, ["language", "word"], "sum(count) AS count")
        )
        for _ in range(iterations):
            e_step = partial(
                _expected_counts,
                shared=share(docs.sparkSession, build_model(probabilities)),
            )
            probabilities = _smooth_probabilities(
                sum_over_tasks(counts_df, probabilities.size, e_step).reshape(shape)
            )

        compute_moments = partial(
            _fit_moments, shared=share(docs.sparkSession, build_model(probabilities))
        )
        sums = sum_over_tasks(counts_df, 3 * len(doc_counts), compute_moments).reshape(
            3, -1
        )
        means, mean_squares = sums[1:] / np.maximum(sums[0], 1)
        return replace(
            build_model(probabilities),
            fit_means=means,
            fit_deviations=np.sqrt(np.maximum(mean_squares - means**2, 0)),
        )

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its posterior probability.

        Texts that are null, empty or contain no letters get ``und`` with score 0, as do all texts if the model was
        trained without labels. Ties are broken by language name. Rows are scored independently, so null ids and
        duplicates are allowed. Existing columns with either name are overwritten. Empty input gives empty output.
        """
        model_bc = share(docs.sparkSession, self)
        schema = "lang_pred STRING, score DOUBLE"
        return with_text_metrics(
            docs,
            valid_text(text_col),
            schema,
            lambda texts: model_bc.value.classify(texts)[:2],
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.65,
        wanted: Collection[str] | None = None,
        text_col: str = "text",
    ) -> DataFrame:
        """Return, unchanged, the rows whose language scores at least ``min_score`` and is in ``wanted``, if given.

        The score only compares the trained languages with each other. To reject junk and unseen languages, a text is
        also dropped if its log-likelihood per byte is far below that of its predicted language's training data.
        """
        model_bc = share(docs.sparkSession, self)
        schema = "lang_pred STRING, score DOUBLE, fits BOOLEAN"
        input_df = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
        scored_df = with_text_metrics(
            input_df,
            valid_text("text"),
            schema,
            lambda texts: model_bc.value.classify(texts),
        )
        is_allowed = col("lang_pred").isin(
            [*(self.languages if wanted is None else wanted)]
        )
        return scored_df.filter(
            is_allowed & col("fits") & (col("score") >= min_score)
        ).select("row.*")

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's language, its score and whether it meets the likelihood threshold. Runs on executors."""
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.zeros(len(texts), bool),
            )
        words = _extract_letter_words(texts)
        log_probs = self.vocabulary.log_likelihoods(words.distinct, self.probabilities)
        log_joint = words.sums(log_probs) + np.log(self.documents)
        score = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
        lang_ids = log_joint.argmax(axis=1)
        word_counts = np.diff(words.offsets)
        margins = _MARGIN + _CHANCE_MARGIN / np.sqrt(np.maximum(word_counts, 1))
        thresholds = self.fit_means[lang_ids] - margins * self.fit_deviations[lang_ids]
        # Score each word in its own most likely language, so quoting another trained language is not penalised.
        is_inlier = words.sums(log_probs.max(axis=1)) >= thresholds * words.sums(
            _word_byte_lengths(words.distinct)
        )
        has_letters = word_counts > 0
        return (
            np.where(has_letters, np.take(self.languages, lang_ids), UNDETERMINED),
            score * has_letters,
            is_inlier,
        )
