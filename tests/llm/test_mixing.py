"""Tests for entropy-balanced source mixing: target sizes, sampling rates and rounding."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from dugout.llm.mixing import SourceMixer, capped_targets, source_names
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import values

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS = {"hot": 1, "plain": 2, "tiny": 3, None: 1}


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    sources = (
        ["hot"] * 900
        + ["plain"] * 400
        + ["tiny"] * 5
        + [None] * 300
        + ["unlisted"] * 20
    )
    return [
        (doc_id, "word " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]


def run_mixing_plan(mixer, spark, rows):
    plan_pdf = (
        mixer.plan(documents(spark, rows, SCHEMA)).toPandas().sort_values("doc_id")
    )
    return plan_pdf.assign(source=[str(source) for _, _, source in rows])


@pytest.fixture(scope="module")
def plan(spark, rows):
    return run_mixing_plan(SourceMixer(WEIGHTS), spark, rows)


def reference_sampling_rates(sizes, target_size):
    """Use bisection to find the capped, exponentially tilted rates that yield the target word count."""
    low, high = -50.0, 2.0
    for _ in range(100):
        rates = np.exp(np.minimum((low + high) / 2 * sizes, np.log(3)))
        low, high = (
            ((low + high) / 2, high)
            if rates @ sizes < target_size
            else (low, (low + high) / 2)
        )
    return rates


def reference_copy_counts(sizes, rates, draws, target_size):
    """Round the rates down, then in each pass round up in priority order until the next document exceeds the budget."""
    copies, fractions = np.floor(rates), rates % 1
    for budget_factor in (1, 1, 1, 2):
        shortfall = target_size - copies @ sizes
        budget = budget_factor * shortfall * (shortfall > 1e-4 * target_size)
        (candidates,) = np.nonzero((copies < rates) & (sizes > 0) & (sizes <= budget))
        odds = (
            draws[candidates]
            / (1 - draws[candidates])
            * (1 / fractions[candidates] - 1)
        )
        ranked = candidates[
            np.argsort(odds if budget_factor == 1 else (sizes - draws)[candidates])
        ]
        copies[ranked[sizes[ranked].cumsum() <= budget]] += 1
    return copies


def test_targets_are_capped_and_excess_is_redistributed():
    assert capped_targets([100, 100], [1, 3], 200, 3) == [50, 150]
    assert capped_targets([1000, 10, 150, 0], [1, 2, 1, 3], 1160, 3) == [
        680,
        30,
        450,
        0,
    ]
    assert capped_targets([10, 90], [1, 0], 100, 3) == [30, 0]


def test_rates_and_copy_counts_match_reference(spark, rows, plan):
    hashes_df = documents(spark, rows, SCHEMA).selectExpr(
        "doc_id", "xxhash64(0, source, doc_id, text) AS lot"
    )
    plan_with_draws = plan.assign(
        draw=[
            ((row_hash % 2**64 >> 12) + 0.5) / 2**52
            for _, row_hash in values(hashes_df, "doc_id", "lot")
        ]
    )
    for _, docs in plan_with_draws[plan_with_draws.target > 0].groupby("source"):
        for _, bucket in docs[docs["size"] > 0].groupby(
            docs["size"].map(int.bit_length)
        ):
            bucket_target = (
                bucket["size"].sum() * docs.target.iloc[0] / docs["size"].sum()
            )
            assert bucket.rate.to_numpy() == pytest.approx(
                reference_sampling_rates(bucket["size"].to_numpy(), bucket_target),
                rel=1e-3,
            )
        assert list(docs.copies) == list(
            reference_copy_counts(
                *docs[["size", "rate", "draw"]].T.values, docs.target.iloc[0]
            )
        )


def test_downsampling_preserves_share_of_long_documents(plan):
    hot_docs = plan[plan.source == "hot"]
    long_docs = hot_docs[hot_docs["size"] >= 64]
    ratio = hot_docs.target.iloc[0] / hot_docs["size"].sum()
    assert long_docs.copies @ long_docs["size"] / long_docs[
        "size"
    ].sum() == pytest.approx(ratio, rel=0.25)


def test_duplicate_rows_are_rounded_individually(spark):
    docs = documents(
        spark, [(1, "a " * 50, "x")] * 1000 + [(2, "a " * 50, "y")] * 1000, SCHEMA
    )
    mixer = SourceMixer({"x": 1, "y": 2})
    assert Counter(values(mixer.mix(docs), "doc_id")) == {1: 667, 2: 1333}
    assert values(
        mixer.plan(docs).groupBy("doc_id").sum("copies"), "doc_id", "sum(copies)"
    ) == [(1, 667), (2, 1333)]


def test_query_plans_stay_small_with_many_sources(spark, plans):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "repeat('a ', 10) AS text", "string(id % 20000) AS source"
    )
    plan_df = SourceMixer({str(n): 1 + n % 2 for n in range(20_000)}).plan(docs)
    assert set(
        values(plan_df.groupBy(plan_df.doc_id % 20_000).sum("copies"), "sum(copies)")
    ) == {2, 4}
    assert sum(len(query_plan) > 20_000 for query_plan in plans) <= 2


def test_rates_are_exponentially_tilted_and_meet_targets(spark, rows):
    plan = run_mixing_plan(SourceMixer(WEIGHTS, balance_lengths=False), spark, rows)
    by_source = dict(list(plan.groupby("source")))
    words_per_weight = (plan["size"].sum() - 3 * by_source["tiny"]["size"].sum()) / 4
    for source, weight in (("hot", 1), ("plain", 2), ("None", 1)):
        docs = by_source[source]
        assert set(docs.source_size) == {docs["size"].sum()}
        assert list(set(docs.target)) == pytest.approx([weight * words_per_weight])
        assert docs.rate @ docs["size"] == pytest.approx(
            weight * words_per_weight, rel=2e-4
        )
        tilt = np.log(docs.rate[docs["size"] == 10].iloc[0]) / 10
        assert list(docs.rate) == pytest.approx(
            list(np.minimum(3, np.exp(tilt * docs["size"])))
        )
    assert set(by_source["tiny"].copies) == {3}
    assert set(by_source["unlisted"].copies) == {0}


def test_copy_counts_approximate_rates_and_targets(plan):
    assert ((plan.copies - plan.rate).abs() < 1).all()
    assert plan.copies.max() == 3
    for _, docs in plan.groupby("source"):
        assert docs.copies @ docs["size"] == pytest.approx(
            docs.target.iloc[0], rel=1e-3
        )
    for _, docs in plan.groupby(plan.rate % 1 > 0.5):
        assert docs.copies.mean() == pytest.approx(docs.rate.mean(), abs=0.06)


def test_mix_matches_plan_regardless_of_row_order(spark, rows, plan):
    docs = documents(spark, rows[::-1], SCHEMA).repartition(3)
    mixed_df = SourceMixer(WEIGHTS).mix(docs)
    assert mixed_df.columns == docs.columns
    assert Counter(values(mixed_df, "doc_id", "size")) == +Counter(
        {(doc_id, "extra"): copies for doc_id, copies in enumerate(plan.copies)}
    )


def test_zero_length_power_gives_uniform_rate_per_source(spark):
    rows = [(1, "a " * 10, "x"), (2, "a " * 30, "x"), (3, "a " * 60, "y")]
    plan_df = SourceMixer({"x": 1, "y": 1}, share=0.8, length_power=0).plan(
        documents(spark, rows, SCHEMA)
    )
    assert values(plan_df, "rate") == pytest.approx([2 / 3, 1, 1], rel=1e-3)
    # Keeping the only document in source y overshoots its 40-word target, but dropping it would give a larger error.
    assert values(plan_df, "copies") == [1, 1, 1]


def test_plan_includes_every_edge_case_row(spark):
    docs = documents(
        spark,
        [(*row, None) for row in EDGE_CASE_ROWS] + [(99, None, "wordless")],
        SCHEMA,
    )
    plan_df = SourceMixer({None: 1, "wordless": 5}).plan(docs)
    expected = [(len((text or "").encode().split()), 1) for _, text in EDGE_CASE_ROWS]
    assert values(plan_df, "size", "copies") == sorted([*expected, (0, 0)])


def test_sources_are_ordered_by_code_point(spark):
    names = ["B", "a", "src10", "src2", "￿", "🧤", None]
    docs = documents(spark, [(1, "", name) for name in names[::-1] * 2], SCHEMA)
    assert source_names(docs) == names
    with pytest.raises(ValueError, match="sources"):
        source_names(docs, max_sources=6)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert not SourceMixer({}).mix(documents(spark, [], SCHEMA)).collect()
    with pytest.raises(ValueError, match="negative"):
        SourceMixer({"a": -1})
