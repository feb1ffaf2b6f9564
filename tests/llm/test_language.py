"""Tests for language identification: the forward algorithm against brute-force enumeration, and held-out accuracy."""

import math
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from dugout.llm import segmentation
from dugout.llm.language import LanguageIdentifier, read_vocabulary
from dugout.llm.queries import LANGUAGE_VOCABULARY, get_tokenizer_path
from dugout.llm.segmentation import SPAN_BYTES, Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import values

SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
SMALL_VOCABULARY = Vocabulary(
    [b" a", b"ab", b"ba", b"aba", b" abab", b"bbb", "é".encode(), "aé".encode()]
)
WORDS = ["a", "abab", "babababbb", "aéb", "zz"]


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    if not data:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces)
        if data.startswith(piece)
    ]
    return [
        [piece_id, *suffix_ids]
        for piece_id, piece in prefixes
        for suffix_ids in enumerate_segmentations(data[len(piece) :])
    ]


@pytest.fixture(scope="module")
def probabilities():
    return (
        np.random.default_rng(0).dirichlet(np.ones(len(SMALL_VOCABULARY.pieces)), 2).T
    )


@pytest.fixture(
    params=[(SPAN_BYTES, 32_768), (4, 32_768), (3, 16), (2, 1), (1, 32_768)], ids=str
)
def any_spans(request, monkeypatch):
    """Vary span size and lattice width, covering pieces that cross one or more spans and lattices that end mid-word."""
    monkeypatch.setattr(segmentation, "SPAN_BYTES", request.param[0])
    monkeypatch.setattr(segmentation, "_LATTICE_WIDTH", request.param[1])


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(get_tokenizer_path(LANGUAGE_VOCABULARY))


@pytest.fixture(scope="module")
def identifier(spark, vocabulary):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for seed in range(10)
        for lang in SYLLABLES
    ]
    edge_cases = [
        (None, None, "en"),
        (1, "", "de"),
        (2, generate_text(0, 5000, "fr"), None),
        rows[0],
    ]
    return LanguageIdentifier.fit(
        documents(spark, rows + edge_cases, SCHEMA), vocabulary
    )


def test_likelihood_sums_over_all_segmentations(probabilities, any_spans):
    expected = [
        sum(
            probabilities[piece_ids].prod(axis=0)
            for piece_ids in enumerate_segmentations(f" {word}".encode())
        )
        for word in WORDS
    ]
    assert SMALL_VOCABULARY.log_likelihoods(
        pa.array(WORDS), probabilities
    ) == pytest.approx(np.log(expected))


def test_expected_counts_are_weighted_over_all_segmentations(probabilities, any_spans):
    counts = np.array([1, 2, 3, 4, 5])
    lang_indices = np.array([0, 1, 1, 0, 1])
    expected = np.zeros(probabilities.shape)
    for word, count, lang_index in zip(WORDS, counts, lang_indices):
        segmentations = enumerate_segmentations(f" {word}".encode())
        weights = [
            probabilities[piece_ids, lang_index].prod() for piece_ids in segmentations
        ]
        for piece_ids, weight in zip(segmentations, weights):
            np.add.at(expected[:, lang_index], piece_ids, count * weight / sum(weights))
    assert SMALL_VOCABULARY.expected_counts(
        pa.array(WORDS), counts, lang_indices, probabilities
    ) == pytest.approx(expected)


def test_scores_every_byte_of_very_long_word():
    length = 40_000 * SPAN_BYTES + 5
    uniform_probs = np.full((len(SMALL_VOCABULARY.pieces), 1), 1e-8)
    assert SMALL_VOCABULARY.log_likelihoods(
        pa.array(["z" * length]), uniform_probs
    ) == pytest.approx((length + 1) * math.log(1e-8))


def test_long_words_with_low_probability_pieces_do_not_underflow(vocabulary):
    words = [
        "donaudampfschifffahrtsgesellschaft" * 9,
        "我们今天不知道" * 40,
        "действительно" * 30,
        "x" * 999,
        "ᚠᚢᚦ" * 50,
    ]
    low_probs = np.random.default_rng(0).uniform(
        1e-8, 1e-7, (len(vocabulary.pieces), 1)
    )
    log_weights = dict(zip(vocabulary.pieces, np.log(low_probs[:, 0])))
    expected = []
    for text in (f" {word}".encode() for word in words):
        log_forward = [0.0]
        for end in range(1, len(text) + 1):
            starts = [start for start in range(end) if text[start:end] in log_weights]
            log_forward.append(
                np.logaddexp.reduce(
                    [
                        log_forward[start] + log_weights[text[start:end]]
                        for start in starts
                    ]
                )
            )
        expected.append(log_forward[-1])
    assert vocabulary.log_likelihoods(pa.array(words), low_probs)[
        :, 0
    ] == pytest.approx(expected, rel=1e-12)

    piece_counts = vocabulary.expected_counts(
        pa.array(words), np.ones(len(words)), np.zeros(len(words), int), low_probs
    )
    assert piece_counts[:, 0] @ [*map(len, vocabulary.pieces)] == pytest.approx(
        len(" ".join(["", *words]).encode())
    )


def test_predicts_language_of_held_out_texts(spark, identifier):
    rows = [
        (seed, generate_text(seed, 8, lang), lang)
        for seed in range(100, 150)
        for lang in SYLLABLES
    ]
    rows += [
        (1, generate_text(1, 30, "fr").upper(), "fr"),
        (2, generate_text(1, 300) + generate_text(2, 2000, "de"), "de"),
    ]
    predictions_df = identifier.predict(documents(spark, rows, SCHEMA))
    assert all(
        lang == lang_pred and score > 0.9
        for lang, lang_pred, score in values(
            predictions_df, "lang", "lang_pred", "score"
        )
    )
    assert identifier.probabilities.sum(axis=0) == pytest.approx(1)


def test_predict_handles_edge_cases(spark, identifier):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (20, "́ ² Ⅷ _")]).selectExpr(
        "*", "7 AS score", "7 AS LANG_PRED"
    )
    predictions = values(identifier.predict(docs_df), "text", "lang_pred", "score")
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    for text, lang_pred, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert lang_pred in SYLLABLES and 1 / 3 <= score <= 1
        else:
            assert (lang_pred, score) == ("und", 0)


def test_filters_by_confidence_and_requested_language(spark, identifier):
    docs_df = documents(
        spark,
        enumerate([generate_text(1, 30), generate_text(1, 30, "de"), None, "123", "ж"]),
    ).selectExpr("*", "7 score")
    assert identifier.keep_identified(docs_df).columns == docs_df.columns
    assert values(identifier.keep_identified(docs_df), "doc_id", "score") == [
        (0, 7),
        (1, 7),
    ]
    assert values(identifier.keep_identified(docs_df, wanted=["de"]), "doc_id") == [1]


@pytest.mark.parametrize("learnt", [["en"], ["en", "de"]], ids=str)
def test_drops_long_texts_in_unknown_languages(spark, vocabulary, learnt):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for seed in range(10)
        for lang in learnt
    ]
    identifier = LanguageIdentifier.fit(documents(spark, rows, SCHEMA), vocabulary)
    known_lang_rows = [
        (seed, generate_text(seed, num_words, lang))
        for seed, num_words in enumerate([8, 40, 3000], 100)
        for lang in learnt
    ]
    # Synthetic gibberish for this test.
    gibberish = "".join(Random(0).choices(ascii_lowercase + "    ", k=9000))
    docs_df = documents(
        spark,
        [
            *known_lang_rows,
            (1, generate_text(1, 3000, "fr")),
            (2, gibberish),
            (3, "слово за словом " * 500),
        ],
    )
    assert values(identifier.keep_identified(docs_df), "doc_id") == [
        doc_id for doc_id, _ in known_lang_rows
    ]


def test_breaks_language_ties_alphabetically(spark):
    docs_df = documents(spark, [(1, "abab", "y"), (2, "abab", "x")], SCHEMA)
    predictions_df = LanguageIdentifier.fit(
        docs_df, SMALL_VOCABULARY, iterations=1
    ).predict(docs_df)
    assert values(predictions_df, "lang_pred", "score") == [("x", 0.5)] * 2
    with pytest.raises(ValueError, match="languages"):
        LanguageIdentifier.fit(docs_df, SMALL_VOCABULARY, max_languages=1)


def test_handles_empty_input(spark, identifier):
    assert not identifier.predict(documents(spark, [])).collect()
    empty_model = LanguageIdentifier.fit(documents(spark, [], SCHEMA), SMALL_VOCABULARY)
    assert values(
        empty_model.predict(documents(spark, [(1, "text")])), "lang_pred", "score"
    ) == [("und", 0)]
