"""Tests that compare SimHash near-duplicate detection by ball hashing with a brute-force all-pairs reference."""

import re
from itertools import combinations, pairwise
from random import Random

import pytest
import xxhash

from dugout.llm.components import connected_components
from dugout.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    find_near_duplicates,
)
from dugout.sources.tables import small_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
)
from tests.support import values


def signed(bits: int) -> int:
    return bits - 2**64 * (bits >= 2**63)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return signed(
        sum(
            1 << 63 - bit
            for bit, votes in enumerate(zip(*hashes))
            if 2 * votes.count("1") > len(hashes)
        )
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_similar_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if distance(*pair) <= max_distance
    ]


@pytest.fixture(scope="module")
def rows():
    originals = [generate_text(seed, 1200) for seed in range(20, 26)]
    near_duplicates = [
        f"{text.upper() if n == 1 else text} {generate_text(n, 6 * n)}"
        for text in originals
        for n in range(5)
    ]
    return [
        *EDGE_CASE_ROWS,
        (50, LONG_TEXT + " and a new end"),
        *enumerate(near_duplicates, 100),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints, 4)
    )
    doc_roots = [
        (doc_id, roots[fingerprint])
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
        if doc_id is not None
    ]
    min_id_by_root = {root: doc_id for doc_id, root in sorted(doc_roots, reverse=True)}
    return sort_rows(
        (doc_id, fingerprint, min_id_by_root.get(roots[fingerprint]))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    )


def test_components_match_brute_force(spark, rows, expected):
    assert (
        values(
            find_near_duplicates(documents(spark, rows)),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 5


def test_deduplication_keeps_one_row_per_component(spark, rows, expected):
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    # Two unrelated documents share doc_id 9.
    assert values(deduped_df, "doc_id", "row") == sort_rows(
        (doc_id, "extra") for doc_id in [9, *{row[2] for row in expected}]
    )


@pytest.mark.parametrize(
    ("max_distance", "variants_per_key"),
    [(4, 10**6), (4, 2081), (4, 1), (3, 10**6), (1, 10**6)],
)
def test_edges_respect_max_distance_and_match_brute_force_connectivity(
    spark, max_distance, variants_per_key
):
    rng, fingerprints = Random(max_distance), {0, 2**64 - 1, 2**63}
    for center in [*fingerprints, *(rng.getrandbits(64) for _ in range(25))]:
        fingerprints |= {
            center ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
            for num_flips in (0, 3, 4, 5, 6)
        }
    # Add a dense cluster of fingerprints that vary in only 12 bit positions.
    fingerprints |= {
        rng.getrandbits(64) & 0x8001_0203_8401_0A03 ^ 0x1234_5678_9ABC_DEF0
        for _ in range(70)
    }
    fingerprints = sorted(map(signed, fingerprints))
    fingerprints_df = small_table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint BIGINT"
    )
    edges = values(
        fingerprint_links(fingerprints_df, max_distance, variants_per_key), "a", "b"
    )
    assert len(set(map(frozenset, edges))) == len(edges)
    assert all(0 < distance(*edge) <= max_distance for edge in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints, max_distance)
    )


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_of_path_and_star_graphs(spark, links_per_task):
    path_nodes = Random(0).sample(range(-20, 20), 40)
    edges = [
        *pairwise(path_nodes),
        *((500, leaf) for leaf in range(100, 300)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        small_table(spark, edges, "a BIGINT, b BIGINT").repartition(8), links_per_task
    )
    assert values(components_df, "node", "root") == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_handles_empty_input(spark):
    assert not drop_near_duplicates(documents(spark, [])).collect()
