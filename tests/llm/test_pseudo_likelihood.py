"""Tests that the model has normalized conditionals and correct gradients, and scores held-out text above shuffled text."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from dugout.llm import lexicon, pseudo_likelihood, queries, window_network
from dugout.llm.pseudo_likelihood import MaskedLanguageModel, TrainingConfig
from dugout.llm.window_network import BOUNDARY_CODE, OWN_SYMBOLS, SYMBOLS, WindowNetwork
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    sort_rows,
    generate_text,
)
from tests.support import values

ROWS = [
    (seed, generate_text(seed, 300, lang))
    for seed, lang in enumerate(list(SYLLABLES) * 40)
]


@pytest.fixture(scope="module")
def network():
    return WindowNetwork(
        3, np.random.default_rng(0).normal(0, 0.3, len(WindowNetwork(3).parameters))
    )


@pytest.fixture(scope="module")
def model(spark):
    return MaskedLanguageModel.fit(
        documents(spark, ROWS), TrainingConfig(lexicon_size=700)
    )


def split_words(text):
    return [word.decode() for word in text.encode().split()]


def reference_lexicon(texts):
    """Return a function that maps any word to its (symbol, rank) pair."""

    def sort_by_frequency(counts):
        return sorted(counts, key=lambda key: (-counts[key], key))

    counts = Counter(word for text in texts for word in split_words(text))
    word_symbols = dict(
        zip(
            (word for word in sort_by_frequency(counts) if len(word.encode()) <= 64),
            range(512),
        )
    )
    shape_counts = Counter(
        word[0] + word[-1] for word in counts.elements() if word not in word_symbols
    )
    shape_symbols = dict(zip(sort_by_frequency(shape_counts), range(512, 1023)))
    words_per_symbol = Counter()
    ranks = {}

    def get_symbol(word):
        return word_symbols.get(word, shape_symbols.get(word[0] + word[-1], 1023))

    for word in sort_by_frequency(counts):
        ranks[word] = words_per_symbol[get_symbol(word)] = (
            words_per_symbol[get_symbol(word)] + 1
        )
    return lambda word: (get_symbol(word), ranks.get(word, 0))


def reference_log_prob(layers, encoded_words):
    """Compute the pseudo-log-likelihood one word at a time in double precision."""

    def log_softmax(logits):
        return logits - np.logaddexp.reduce(logits)

    padded_symbols = [1024, 1024, *(symbol for symbol, _ in encoded_words), 1024, 1024]
    total = 0.0
    for i, (symbol, rank) in enumerate(encoded_words):
        inputs = (
            layers["embeddings"][
                [*padded_symbols[i : i + 2], *padded_symbols[i + 3 : i + 5]]
            ]
            .astype(float)
            .ravel()
        )
        hidden = np.maximum(layers["hidden"] @ inputs + layers["hidden_bias"][:, 0], 0)
        group, member = divmod(symbol, 32)
        total += log_softmax(layers["group"] @ hidden + layers["group_bias"][:, 0])[
            group
        ]
        total += log_softmax(
            layers["member"][group] @ hidden + layers["member_bias"][group, :, 0]
        )[member]
        if symbol >= 512:
            length_logits, bit_logits = np.split(
                layers["rank"][group - 16] @ hidden, [len(layers["length_bias"])]
            )
            total += log_softmax(
                length_logits + layers["length_bias"][:, symbol - 512]
            )[rank.bit_length()]
            total += sum(
                log_softmax(np.array([0, logit]))[int(bit)]
                for bit, logit in zip(f"{rank:b}"[1:], bit_logits)
            )
    return total


def test_predictions_are_normalized_and_use_only_the_bidirectional_context(network):
    def score_center(*window):
        return network.log_probabilities(
            np.array(
                [BOUNDARY_CODE, BOUNDARY_CODE, *window, BOUNDARY_CODE, BOUNDARY_CODE]
            )
        )[5]

    codes = [
        code
        for code in range(8 * SYMBOLS)
        if code % SYMBOLS >= OWN_SYMBOLS or code // SYMBOLS == 1
    ]
    assert sum(
        math.exp(score_center(1, 2, 3, code, 5, 6, 7)) for code in codes
    ) == pytest.approx(1)
    assert score_center(1, 2, 3, 4, 5, 6, 7) == pytest.approx(
        score_center(9, 2, 3, 4, 5, 6, 9)
    )
    assert score_center(1, 2, 3, 4, 5, 6, 7) != pytest.approx(
        score_center(1, 9, 3, 4, 5, 6, 7)
    )
    assert score_center(1, 2, 3, 4, 5, 6, 7) != pytest.approx(
        score_center(1, 2, 3, 4, 5, 9, 7)
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    codes = np.array(
        [
            BOUNDARY_CODE,
            BOUNDARY_CODE,
            *rng.integers(0, 8 * SYMBOLS, 40),
            7,
            7,
            7000,
            7000,
            BOUNDARY_CODE,
            BOUNDARY_CODE,
        ]
    )
    gradient = network.gradient(
        codes,
        np.where(codes == BOUNDARY_CODE, SYMBOLS, codes % SYMBOLS),
        np.flatnonzero(codes != BOUNDARY_CODE),
    )
    for step in rng.normal(0, 1e-7, (5, len(gradient))):
        log_probs_minus, log_probs_plus = (
            WindowNetwork(3, network.parameters + sign * step).log_probabilities(codes)
            for sign in (-1, 1)
        )
        assert (log_probs_minus - log_probs_plus).sum() / 2 == pytest.approx(
            gradient @ step, rel=1e-4
        )


def test_training_skips_logarithms_and_scoring_skips_gradients(network, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("the result would be thrown away")

    rng = np.random.default_rng(2)
    codes = np.array(
        [
            BOUNDARY_CODE,
            BOUNDARY_CODE,
            *rng.integers(0, 8 * SYMBOLS, 7000),
            BOUNDARY_CODE,
            BOUNDARY_CODE,
        ]
    )
    with monkeypatch.context() as patch:
        patch.setattr(np, "log", fail_if_called)
        assert (
            WindowNetwork(3, network.parameters.copy()).train(codes, 0.01, rng) == 7000
        )
    monkeypatch.setattr(window_network._ForwardPass, "to_errors", fail_if_called)
    encoded_words = [(code % SYMBOLS, code // SYMBOLS) for code in codes[2:-2].tolist()]
    assert network.log_probabilities(codes).sum() == pytest.approx(
        reference_log_prob(network.layers, encoded_words)
    )


def test_score_sums_log_probs_of_individually_masked_words(spark, model):
    words = [*generate_text(500, 25).split(), "Unheard-of", "汉字"]
    encoded_words = list(map(reference_lexicon(text for _, text in ROWS), words))
    oov_bytes = sum(
        len(word.encode()) + 1
        for word, (_, rank) in zip(words, encoded_words)
        if not rank
    )
    total = reference_log_prob(
        model.network.layers, encoded_words
    ) - oov_bytes * math.log(256)
    docs = documents(
        spark, [(0, "before"), (1, " ".join(words)), (2, "after")]
    ).coalesce(1)
    scores = values(
        model.score(docs), "doc_id", "n_tokens", "log_prob", "pseudo_perplexity"
    )
    assert scores[1] == pytest.approx(
        (1, len(words), total, math.exp(-total / len(words))), rel=1e-4
    )


def test_query_matches_reference_with_model_trained_on_repartitioned_input(
    spark, small_dir
):
    docs = queries.read_table(spark, small_dir, "documents")
    texts = dict(values(docs, "doc_id", "text"))
    layers = MaskedLanguageModel.fit(docs.repartition(16)).network.layers
    encode_word = reference_lexicon(texts.values())
    expected = {
        doc_id: reference_log_prob(layers, [*map(encode_word, split_words(text))])
        for doc_id, text in texts.items()
    }
    actual = dict(
        values(queries.pseudo_likelihood_scores(spark, small_dir), "doc_id", "log_prob")
    )
    assert actual == pytest.approx(expected, rel=1e-5)


def test_context_distinguishes_words_with_the_same_shape(spark, model):
    encode_word = reference_lexicon(text for _, text in ROWS)
    words_by_symbol = {}
    for word in sorted({word for _, text in ROWS for word in text.split()}):
        words_by_symbol.setdefault(encode_word(word)[0], []).append(word)
    pairs = [words[:2] for words in words_by_symbol.values() if len(words) > 1]
    texts = [
        f"{a} {generate_text(1, 9)} {b} {generate_text(2, 9, 'de')}"
        for pair in pairs
        for a, b in (pair, pair[::-1])
    ]
    scores = np.array(
        values(model.score(documents(spark, enumerate(texts))), "doc_id", "log_prob")
    )[:, 1]
    assert len(pairs) > 100 and np.abs(scores[::2] - scores[1::2]).min() > 1e-5


def test_scores_are_independent_of_broadcast_lexicon_size(spark, model):
    expected = dict(values(model.corpus_scores, "doc_id", "log_prob"))
    for size in (0, 1_000_000):
        other_model = MaskedLanguageModel.fit(
            documents(spark, ROWS), TrainingConfig(lexicon_size=size)
        )
        assert dict(
            values(other_model.corpus_scores, "doc_id", "log_prob")
        ) == pytest.approx(expected)


def test_long_repeated_words_are_scored_by_frequency(spark):
    frequent_word = "a" + "bc" * 50 + "z"
    rare_word = "a" + "de" * 90 + "z"
    corpus = documents(
        spark, enumerate([f"{frequent_word} " * 6000, f"{rare_word} " * 2000])
    )
    untrained_model = MaskedLanguageModel.fit(
        corpus, TrainingConfig(parts=1, learning_rate=0)
    )
    docs = documents(
        spark,
        [
            (None, f"{frequent_word} {frequent_word}"),
            (None, f"{rare_word} {rare_word}"),
        ],
    )
    lower, higher = values(untrained_model.score(docs), "log_prob")
    # Ranks 2 and 3 have the same bit length, so each gets half of that length's probability mass.
    assert higher - lower == pytest.approx(2 * math.log(3 * 2), rel=1e-5)


def test_each_word_is_a_training_target_once_regardless_of_batch_size(
    spark, monkeypatch
):
    targets, batch_sizes = [], iter([1, 7, 3, 100])

    def run_as_single_task(df, size, compute_vector):
        return compute_vector(df.toArrow().to_batches(next(batch_sizes)))

    def record_targets(network, codes, symbols, positions):
        targets.extend(symbols[positions])
        return np.zeros_like(network.parameters)

    monkeypatch.setattr(pseudo_likelihood, "sum_over_tasks", run_as_single_task)
    monkeypatch.setattr(WindowNetwork, "gradient", record_targets)
    texts = [
        " ".join(f"w{length}_{i}" for i in range(length)) for length in range(30)
    ] * 2
    MaskedLanguageModel.fit(
        documents(spark, enumerate(texts)), TrainingConfig(shard_words=50)
    )
    assert Counter(targets) == dict.fromkeys(range(sum(range(30))), 2)


def test_held_out_text_scores_higher_than_shuffled_text(spark, model):
    texts = [generate_text(900, 400, lang) for lang in SYLLABLES]
    shuffled_texts = [
        " ".join(Random(0).sample(text.split(), len(text.split())))
        for text in (*texts, " ".join(texts))
    ]
    scores = dict(
        values(
            model.score(documents(spark, enumerate(texts + shuffled_texts))),
            "doc_id",
            "log_prob",
        )
    )
    assert all(scores[n] > scores[n + 3] for n in range(3))
    assert scores[3] + scores[4] + scores[5] > scores[6] + 500


def test_corpus_scores_match_rescoring_the_training_documents(spark, model):
    rescored_df = model.score(documents(spark, ROWS[::-1]))
    assert values(model.corpus_scores, "log_prob") == pytest.approx(
        values(rescored_df, "log_prob")
    )


def test_training_and_scoring_handle_edge_case_rows(spark):
    scores = MaskedLanguageModel.fit(
        documents(spark, EDGE_CASE_ROWS), TrainingConfig(parts=1)
    ).corpus_scores.collect()
    expected = sort_rows(
        (doc_id, len((text or "").encode().split())) for doc_id, text in EDGE_CASE_ROWS
    )
    assert sort_rows(row[:2] for row in scores) == expected
    for _, n_tokens, log_prob, perplexity in scores:
        assert (
            -math.inf < log_prob < 0 and perplexity > 1
            if n_tokens
            else (log_prob, perplexity) == (0, None)
        )


def test_fit_uses_map_in_arrow_without_scalar_python_udfs(spark, plans):
    MaskedLanguageModel.fit(documents(spark, ROWS[:3]), TrainingConfig(parts=1))
    assert "MapInArrow" in "".join(plans) and "EvalPython" not in "".join(plans)


def test_rare_words_are_not_shuffled_as_individual_rows(spark, plans):
    MaskedLanguageModel.fit(
        documents(spark, ROWS[:3]), TrainingConfig(parts=1, lexicon_size=0)
    )
    assert plans and not any(
        operator in "".join(plans)
        for operator in ("posexplode", "collect_list", "SortMergeJoin")
    )


def test_scores_are_independent_of_word_bucketing(spark, monkeypatch):
    monkeypatch.setattr(lexicon, "_BUCKET_BYTES", 200)
    rows = [*ROWS[:12], (12, "é 汉字 a\0b 🙂x🙂 é")]
    model = MaskedLanguageModel.fit(
        documents(spark, rows), TrainingConfig(parts=1, lexicon_size=20)
    )
    encode_word = reference_lexicon(text for _, text in rows)
    expected = {}
    rows += [(13, "ß 汉汉字 🙂🙂 ß a\0\0b " + generate_text(700, 200)), (14, "")]
    for doc_id, text in rows:
        oov_bytes = sum(
            len(word.encode()) + 1
            for word in split_words(text)
            if not encode_word(word)[1]
        )
        codes_log_prob = reference_log_prob(
            model.network.layers, [*map(encode_word, split_words(text))]
        )
        expected[doc_id] = codes_log_prob - oov_bytes * math.log(256)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        actual = dict(
            values(
                model.score(documents(spark, rows).coalesce(2)), "doc_id", "log_prob"
            )
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert model.lexicon.buckets > 256 and actual == pytest.approx(expected, rel=1e-5)


def test_handles_empty_input(spark):
    untrained_model = MaskedLanguageModel.fit(
        documents(spark, []), TrainingConfig(parts=1)
    )
    assert not untrained_model.corpus_scores.collect()
    assert (
        -math.inf
        < untrained_model.score(documents(spark, [(1, "some words")])).first().log_prob
        < 0
    )
