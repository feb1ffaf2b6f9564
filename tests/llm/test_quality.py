"""Tests that compare quality ledger metrics with a Python reference and apply policies to hand-built ledgers."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from dugout.llm import quality, queries
from dugout.llm.quality import BASE, RULES, WEB, Policy, Rule
from dugout.sources.tables import small_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import get_executed_plan, values

LEDGER_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, failure_bits BIGINT, evaluated_bits BIGINT"
)


def reference_quality_metrics(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "é#\n", "\r\n", " "], [12, 4, 1, 1, 1], k=n))
        for n in range(150)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(["a " * 8, "a " * 9, *random_texts], 100)]
    ledger_df = quality.write_ledger(documents(spark, rows))
    actual = values(
        ledger_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == sort_rows(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    )


def test_each_rule_sets_its_own_failure_bit(spark, output_dir):
    words = [a + b + "ly" for a in "abcdefghij" for b in "klmnopqrst"]
    # Synthetic texts that each fail one rule, plus passing texts exactly at the base rule thresholds.
    failing_texts = {
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words[:84] + words[:16]),
        "symbol_heavy": " | ".join(words),
        "repeated_lines": "".join(f"{word}\nhome\nmenu\n" for word in words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(f"{word}12345" for word in words),
        "odd_word_length": " ".join(word * 4 for word in words),
        "stuttering": " ".join(f"{word} {word}" for word in words),
    }
    passing_texts = [
        " ".join(words[:20]),
        " ".join(words[:85] + words[:15]),
        generate_text(1, 500, "de"),
    ]
    rows = [
        *((rule.bit, failing_texts[rule.name]) for rule in RULES),
        *enumerate(passing_texts, 100),
        (200, None),
    ]
    quality.write_ledger(documents(spark, rows), output_dir)
    result_df = quality.apply_policy(spark.read.parquet(output_dir))
    assert "Python" not in get_executed_plan(result_df)
    assert values(result_df, "doc_id", "failure_bits", "kept") == [
        *((rule.bit, 1 << rule.bit, False) for rule in RULES),
        *((doc_id, 0, True) for doc_id in (100, 101, 102)),
        (200, 1, False),
    ]
    assert values(
        quality.apply_policy(result_df, BASE).filter("NOT kept"), "doc_id"
    ) == [0, 1, 200]


def test_ablations_report_impact_of_each_rule(spark):
    failure_masks = [0b000, 0b001, 0b001, 0b011, 0b111, 0b100]
    ledger_df = small_table(
        spark,
        [(n, 10**n, mask, 0b111) for n, mask in enumerate(failure_masks)],
        LEDGER_SCHEMA,
    )
    ablations_df = quality.rule_ablations(
        ledger_df, [BASE, Policy("strict", RULES[:3])]
    )
    assert values(
        ablations_df,
        "policy",
        "rule",
        "kept",
        "failing",
        "regained",
        "regained_words",
        "always_with",
    ) == [
        ("base-1", "repeated_passages", 2, 2, 0, 0, 0b001),
        ("base-1", "too_short", 2, 4, 2, 110, 0),
        ("strict", "repeated_passages", 1, 2, 0, 0, 0b001),
        ("strict", "symbol_heavy", 1, 2, 1, 100_000, 0),
        ("strict", "too_short", 1, 4, 2, 110, 0),
    ]


def test_ablation_query_is_consistent_with_quality_verdicts(spark, small_dir):
    failure_masks = values(queries.quality_verdicts(spark, small_dir), "failure_bits")
    ablations_df = queries.quality_ablations(spark, small_dir).filter(
        f"policy = '{WEB.version}'"
    )
    expected = [
        (
            rule.name,
            sum(mask >> rule.bit & 1 for mask in failure_masks),
            failure_masks.count(1 << rule.bit),
        )
        for rule in RULES
    ]
    assert values(ablations_df, "rule", "failing", "regained") == sorted(expected)


def test_letter_and_uppercase_counts_are_unicode_aware(spark):
    ledger_df = quality.write_ledger(
        documents(spark, enumerate(["★→ 🧤", "ДА нет", "Éé 汉 हिं 1"]))
    )
    assert values(ledger_df, "doc_id", "n_letters", "n_capitals") == [
        (0, 0, 0),
        (1, 5, 2),
        (2, 6, 1),
    ]


def test_rejects_unevaluated_rules_and_duplicate_rule_bits(spark):
    stale_ledger_df = small_table(spark, [(1, 50, 0, BASE.mask)], LEDGER_SCHEMA)
    with pytest.raises(SparkRuntimeException, match="lacks a rule"):
        quality.apply_policy(stale_ledger_df, WEB).collect()
    with pytest.raises(ValueError, match="bit"):
        quality.write_ledger(
            documents(spark, []), rules=[*RULES, Rule(0, "again", "false")]
        )


def test_handles_empty_input(spark):
    ledger_df = quality.write_ledger(documents(spark, []))
    assert not quality.apply_policy(ledger_df).collect()
    assert not quality.rule_ablations(ledger_df).collect()
