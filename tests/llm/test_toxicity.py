"""Held-out accuracy tests on synthetic text, using invented words as toxic terms."""

import re
from itertools import batched
from random import Random

import numpy as np
import pytest
import zstandard

from dugout.llm import toxicity
from dugout.llm.toxicity import ToxicityClassifier
from dugout.sources.tables import small_table
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import values

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"

# Some of these are built from the same syllables as non-toxic words.
TOXIC_WORDS = ["grox", "zibbet", "quarnish", "thererthererther", "inginginginging"]


def written(seed: int, toxic: bool) -> str:
    rng = Random(seed)
    words = generate_text(seed, rng.randrange(40, 400)).split(" ")
    for _ in range(max(2, len(words) // 50) if toxic else 0):
        words.insert(rng.randrange(len(words) + 1), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(100, 400)]
    rows = [(doc_id, written(doc_id, toxic)) for doc_id, toxic in labels]
    # Add many duplicates of one toxic document that contains a rare non-toxic word.
    duplicates = [
        (doc_id, written(1, True) + " marmalade") for doc_id in range(1000, 1040)
    ]
    labels += [
        *((doc_id, 1) for doc_id, _ in duplicates),
        (102, 0),
        (1, 0),
        (2, None),
        (3, 7),
        (9, 0),
        (None, 1),
        (77, 1),
    ]
    return documents(spark, rows + duplicates + EDGE_CASE_ROWS), small_table(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def classifier(labelled):
    return ToxicityClassifier.fit(*labelled)


def test_classifies_held_out_documents(spark, classifier):
    rows = [(doc_id, written(doc_id, doc_id % 2)) for doc_id in range(2000, 2200)]
    predictions = values(
        classifier.predict(documents(spark, rows)), "doc_id", "predicted"
    )
    assert sum(doc_id % 2 != toxic for doc_id, toxic in predictions) <= 2


def test_prediction_covers_end_of_long_text_and_ignores_case(spark, classifier):
    texts = [
        LONG_TEXT,
        f"{LONG_TEXT} {' '.join(TOXIC_WORDS * 4)}",
        f"GROX! {generate_text(5, 60)} (Zibbet)",
        "marmalade " * 30,
    ]
    predictions_df = classifier.predict(documents(spark, enumerate(texts)))
    assert values(predictions_df, "doc_id", "predicted") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 0),
    ]


def test_scores_match_sequential_window_compression(spark, classifier):
    dictionaries = classifier.dictionaries.ordinary, classifier.dictionaries.toxic
    assert all(
        zstandard.ZstdCompressionDict(dictionary).dict_id()
        for dictionary in dictionaries
    )
    assert b" quarnish " in dictionaries[1] and b"quarnish" not in dictionaries[0]
    ordinary_size, toxic_size = map(toxicity.compressor, dictionaries)
    texts = [
        "",
        "zibbet" * 20,
        *(written(seed, seed % 2) for seed in range(3000, 3020)),
    ]
    expected = []
    for text in texts:
        gains = [
            ordinary_size(word.encode()) - toxic_size(word.encode())
            for word in re.findall(r"\w{1,32}", text.lower())
        ]
        batch_sums = [
            sum(gain for gain in batch if gain >= classifier.threshold)
            for batch in batched(gains, 16)
        ]
        features = np.log1p(
            [
                sum(batch_sums),
                sum(batch_sums) / (len(batch_sums) + 4),
                max(batch_sums, default=0),
            ]
        )
        expected.append(1 / (1 + np.exp(-classifier.weights @ [1, *features])))
    actual = values(
        classifier.predict(documents(spark, enumerate(texts))), "doc_id", "score"
    )
    assert [score for _, score in actual] == pytest.approx(expected)


def test_detects_unseen_inflections_of_toxic_words(spark, classifier):
    rows = [
        (seed, re.sub("|".join(TOXIC_WORDS), r"\g<0>s", written(seed, True)))
        for seed in range(4000, 4100)
    ]
    assert sum(values(classifier.predict(documents(spark, rows)), "predicted")) >= 90


def test_selects_lowest_threshold_on_tie(spark):
    labels_df = small_table(spark, [(1, 0), (2, 1)], LABELS_SCHEMA)
    assert (
        ToxicityClassifier.fit(
            documents(spark, [(1, "same"), (2, "same")]), labels_df
        ).threshold
        == 1
    )


def test_shuffle_and_broadcast_joins_produce_same_model(
    labelled, classifier, monkeypatch
):
    monkeypatch.setattr(toxicity, "_BROADCAST_IDS", 0)
    conf = labelled[0].sparkSession.conf
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    conf.set(threshold_key, -1)
    try:
        shuffle_model = ToxicityClassifier.fit(*labelled)
    finally:
        conf.unset(threshold_key)
    assert (shuffle_model.dictionaries, shuffle_model.threshold) == (
        classifier.dictionaries,
        classifier.threshold,
    )
    assert shuffle_model.weights == pytest.approx(classifier.weights)


def test_duplicate_texts_produce_same_model_with_same_or_distinct_ids(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 220)]
    rows = [(doc_id, written(doc_id, toxic)) for doc_id, toxic in labels]
    labels_df = small_table(
        spark, labels + [(doc_id, 1) for doc_id in range(40)], LABELS_SCHEMA
    )
    same_id_model, distinct_ids_model = (
        ToxicityClassifier.fit(
            documents(
                spark, rows + [(n, written(1, True) + " marmalade") for n in ids]
            ),
            labels_df,
        )
        for ids in ([0] * 40, range(40))
    )
    assert same_id_model.dictionaries == distinct_ids_model.dictionaries
    assert same_id_model.weights == pytest.approx(distinct_ids_model.weights)
    assert values(
        same_id_model.predict(documents(spark, [(1, "marmalade " * 30)])), "predicted"
    ) == [0]


def test_fit_removes_duplicates_but_keeps_partially_overlapping_texts(
    spark, monkeypatch
):
    recorded_totals = []
    original_training_windows = toxicity._training_windows

    def record_totals(counts, totals):
        recorded_totals.append(totals.sum())
        return original_training_windows(counts, totals)

    def make_numbered_text(prefix, num_words):
        return " ".join(f"{prefix}_{n}" for n in range(num_words))

    monkeypatch.setattr(toxicity, "_training_windows", record_totals)
    texts = [
        f"{make_numbered_text('shared', 15)} {make_numbered_text(f'own{n}', 45)}"
        for n in range(200)
    ]
    texts += [
        make_numbered_text("long", 5000),
        make_numbered_text("long", 5000).upper(),
        make_numbered_text("long", 5001),
    ]
    labels_df = small_table(
        spark, [(doc_id, 0) for doc_id in range(len(texts))], LABELS_SCHEMA
    )
    ToxicityClassifier.fit(documents(spark, enumerate(texts)), labels_df)
    assert set(recorded_totals) == {200 * 60 + 5000}


def test_handles_edge_case_rows(spark, classifier):
    scored_df = classifier.predict(
        documents(spark, EDGE_CASE_ROWS).selectExpr("*", "7 AS score", "7 AS predicted")
    )
    results = values(scored_df, "text", "score", "predicted", "toxic")
    assert len(results) == len(EDGE_CASE_ROWS)
    assert len(set(results)) == len({text for _, text in EDGE_CASE_ROWS})
    assert all(
        0 <= score < 0.5 and (predicted, extra) == (0, "extra")
        for _, score, predicted, extra in results
    )
    assert (
        len({score for text, score, _, _ in results if text in (None, "", "One")}) == 1
    )


def test_empty_tables(spark, classifier):
    assert not classifier.predict(documents(spark, [])).collect()
    empty_model = ToxicityClassifier.fit(
        documents(spark, []), small_table(spark, [], LABELS_SCHEMA)
    )
    assert values(
        empty_model.predict(documents(spark, [(1, "grox grox")])), "score", "predicted"
    ) == [(0, 0)]
