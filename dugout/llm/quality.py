"""Evaluate document quality rules and record failures as a bitmask in a ledger table.

Texts are scanned once to compute their metrics and evaluate every rule. The ledger stores both, so applying a new
policy version or running a rule ablation only needs bitwise operations on a narrow table, without rereading the text.
"""

import operator
import string
import unicodedata
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from dugout.llm.texts import with_text_metrics, as_bytes, valid_text
from dugout.operators.relational import aggregate
from dugout.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class Rule:
    """``fails`` is a SQL predicate on the text metrics. Stored ledgers depend on ``bit``, so never reuse a bit."""

    bit: int
    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules, all of which a document must pass."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({1 << rule.bit for rule in self.rules})

    def rejects(self) -> Column:
        """Return a predicate for failing ledger rows. It raises if the ledger lacks one of the policy's rules."""
        all_evaluated = col("evaluated_bits").bitwiseAND(self.mask) == self.mask
        stale_error = raise_error(f"the ledger lacks a rule of policy {self.version}")
        return when(
            all_evaluated, col("failure_bits").bitwiseAND(self.mask) != 0
        ).otherwise(stale_error)


RULES = (
    Rule(0, "too_short", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbol_heavy", "100 * n_symbols > 25 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(4, "shouting", "100 * n_capitals > 50 * n_letters"),
    Rule(5, "few_letters", "100 * n_letters < 50 * word_chars"),
    Rule(6, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule(7, "stuttering", "100 * n_echo_words > 30 * n_words"),
)
BASE = Policy("base-1", RULES[:2])
WEB = Policy("web-1", RULES)

_REPEAT_WINDOW = 8

# Characters are counted by their UTF-8 leading byte. Non-ASCII letters and capitals are looked up individually.
_ASCII = bytes(range(0x80))
_NON_ASCII = bytes(range(0xC0, 0x100))
_FIRST_BYTES = {
    "word_chars": _ASCII.translate(None, string.whitespace.encode()) + _NON_ASCII,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
}
_BYTE_CLASSES = np.array(
    [[byte in members for byte in range(256)] for members in _FIRST_BYTES.values()],
    np.int64,
)

MEASUREMENTS = (
    "n_words",
    "n_repeat_words",
    "n_echo_words",
    "n_lines",
    "n_dup_lines",
    *_FIRST_BYTES,
)


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs more than once."""

    def iter_ngrams():
        return zip(*(islice(words, offset, None) for offset in range(_REPEAT_WINDOW)))

    hashes = np.sort(np.fromiter(map(hash, iter_ngrams()), np.int64))
    if not (hashes[1:] == hashes[:-1]).any():
        return 0
    is_repeated = (
        np.fromiter(map(Counter(iter_ngrams()).get, iter_ngrams()), np.int64) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW)))


def _count_character_classes(text: bytes) -> dict[str, int]:
    """Count each ``_FIRST_BYTES`` class. Combining marks count as letters because some scripts use them for vowels."""
    counts = dict(
        zip(
            _FIRST_BYTES,
            _BYTE_CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256),
        )
    )
    for character, count in Counter(text.translate(None, _ASCII).decode()).items():
        category = unicodedata.category(character)
        counts["n_letters"] += count * (category[0] in "LM")
        counts["n_capitals"] += count * (category == "Lu")
    return counts


def _measure_text(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    adjacent_dups = sum(map(operator.eq, words, islice(words, 1, None)))
    char_counts = _count_character_classes(text).values()
    return (
        len(words),
        _count_repeated_words(words),
        adjacent_dups,
        len(lines),
        len(lines) - len(set(lines)),
        *char_counts,
    )


def _measure_block(texts: pa.Array) -> np.ndarray:
    return (
        np.array([_measure_text(text) for text in as_bytes(texts)], np.int64)
        .reshape(-1, len(MEASUREMENTS))
        .T
    )


def write_ledger(
    docs: DataFrame,
    path: str | None = None,
    rules: Sequence[Rule] = RULES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write each row's doc_id, text metrics, failure_bits and evaluated_bits, and return the written table.

    ``path`` is a new Parquet directory, by default in the shared scratch space. Texts are split on ASCII whitespace.
    n_lines counts non-blank lines, and n_dup_lines counts those that duplicate an earlier line. n_repeat_words counts
    words covered by a repeated 8-gram, and n_echo_words counts words equal to the preceding word.

    Texts are never truncated. All metrics are zero for null or empty text, so it fails too_short. Rows are evaluated
    independently: null ids, duplicate ids and duplicate rows each get their own entry. A value exactly at a threshold
    passes, as does a rule that evaluates to null. Other columns are ignored, and empty input produces an empty ledger.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("every rule needs a bit of its own from 0 to 62")
    texts = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    schema = ", ".join(f"{name} BIGINT" for name in MEASUREMENTS)
    metrics = with_text_metrics(texts, valid_text("text"), schema, _measure_block)
    failure_flags = (
        when(expr(rule.fails), 1 << rule.bit).otherwise(0) for rule in rules
    )
    ledger = metrics.select(
        "doc_id",
        *MEASUREMENTS,
        reduce(Column.bitwiseOR, failure_flags, lit(0).cast("long")).alias(
            "failure_bits"
        ),
        lit(sum(1 << bit for bit in bits)).cast("long").alias("evaluated_bits"),
    )
    path = path or new_scratch_path(docs.sparkSession, "quality-ledger")
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = WEB) -> DataFrame:
    """Add the policy version (``policy``) and a pass flag (``kept``) to the ledger."""
    return ledger.withColumns(
        {"policy": lit(policy.version), "kept": ~policy.rejects()}
    )


def rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = (BASE, WEB)
) -> DataFrame:
    """Report the effect of removing each rule from each policy.

    ``failing`` counts the documents that fail the rule. ``regained`` counts those that fail only that rule, and
    ``regained_words`` is their total word count. ``always_with`` is a bitmask of the policy's other rules that every
    failing document also fails; any one of them makes the rule redundant. The ledger is pre-aggregated to one row per
    bit pattern.
    """
    patterns = aggregate(
        ledger,
        ["failure_bits", "evaluated_bits"],
        "count(*) AS docs",
        "sum(n_words) AS words",
    )
    rule_structs = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            lit(1 << rule.bit).cast("long").alias("bit"),
            when(policy.rejects(), col("failure_bits").bitwiseAND(policy.mask))
            .otherwise(0)
            .alias("broken"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    return aggregate(
        patterns.select("docs", "words", inline(array(*rule_structs))),
        ["policy", "rule"],
        "sum(IF(broken = 0, docs, 0)) AS kept",
        "sum(IF(broken & bit != 0, docs, 0)) AS failing",
        "sum(IF(broken = bit, docs, 0)) AS regained",
        "sum(IF(broken = bit, words, 0)) AS regained_words",
        "bit_and(broken & ~bit) FILTER (WHERE broken & bit != 0) AS always_with",
    )
