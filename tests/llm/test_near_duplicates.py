"""Test the parity-sketch similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lossrun.llm import queries
from lossrun.llm.common.arrays import sizes_to_bounds
from lossrun.llm.dedup import near_duplicates
from lossrun.llm.dedup.components import connected_components
from lossrun.llm.dedup.sketches import SimilarityConfig, compute_block_keys
from lossrun.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_clashing_columns,
    split_words,
)


def reference_near_duplicates(texts: dict, similarity: SimilarityConfig) -> list[tuple]:
    width = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, fold=True)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    labels = {doc_id: doc_id for doc_id in texts}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if a and len(a & b) >= threshold * len(a | b):
            low, high = sorted((labels[id_a], labels[id_b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted((doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in texts)


def generate_near_duplicate_clusters(seed: int) -> dict:
    """Generate clusters of edited copies, many just above or below the similarity threshold."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE two"]
    for size, n_copies in [(6, 8), (13, 12), (34, 25), (66, 90), (130, 60), (1500, 6)]:
        cluster = [generate_words(rng, size)]
        for _ in range(n_copies):
            variant = rng.choice(cluster[: rng.choice([1, 99])])[rng.randint(0, 1) :]
            for word in generate_words(rng, rng.randint(0, 1 + size // 45)):
                variant.insert(
                    rng.choice([len(variant), rng.randint(0, len(variant))]), word
                )
            cluster.append(variant)
        texts += map(" ".join, cluster)
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1.0])
def test_sets_at_threshold_share_a_required_blocking_key(threshold):
    similarity = SimilarityConfig(3, threshold)
    rng = np.random.default_rng(0)
    numerator, denominator = similarity.ratio()
    for n_shared in [*range(1, 140), 511, 512, 1000]:
        n_unshared = n_shared * denominator // numerator - n_shared
        for n_left_only in {0, n_unshared // 2}:
            hashes = rng.integers(0, 2**64, n_shared + n_unshared, np.uint64)
            pair = [
                np.sort(hashes[: n_left_only + n_shared]),
                np.sort(hashes[n_left_only:]),
            ]
            blocks = compute_block_keys(
                np.concatenate(pair), sizes_to_bounds(list(map(len, pair))), similarity
            )
            required_keys = [set(), set()]
            for set_id, band, n_spare in set(
                zip(blocks["set"], blocks["band"], blocks["spare"])
            ):
                keys = blocks["key"][
                    (blocks["set"] == set_id) & (blocks["band"] == band)
                ]
                required_keys[set_id] |= set(
                    sorted(keys.view(np.uint64))[: len(keys) - n_spare]
                )
            assert required_keys[0] & required_keys[1]


@pytest.mark.parametrize(
    "similarity, tile_load",
    [(SimilarityConfig(3, 0.9), 64_000), (SimilarityConfig(5, 0.8), 1_500)],
)
def test_clusters_match_brute_force(spark, monkeypatch, similarity, tile_load):
    monkeypatch.setattr(near_duplicates, "SMALL_TILE_LOAD", tile_load)
    monkeypatch.setattr(near_duplicates, "LARGE_TILE_LOAD", 3 * tile_load)
    texts = generate_near_duplicate_clusters(tile_load)
    rows = [*texts.items(), *list(texts.items())[::7], (None, "one")]
    clusters = near_duplicates.cluster_near_duplicates(
        documents(spark, rows), similarity
    )
    assert sorted(map(tuple, clusters.collect())) == reference_near_duplicates(
        texts, similarity
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = " ".join(generate_words(random.Random(0), 100))
    rows = [
        (5, text),
        (3, f"{text} more"),
        (9, text.upper()),
        (None, text),
        (1, None),
        (2, None),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "dropped", "component_id", "keys"
    )
    deduped = near_duplicates.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert {row.doc_id for row in deduped.collect()} == {None, 1, 2, 3}


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates.cluster_near_duplicates(documents(spark, [])).collect() == []


def test_shuffled_path_graph_is_one_connected_component(spark):
    nodes = random.Random(0).sample(range(24), 24)
    edges = create_local_df(
        spark, [*zip(nodes, nodes[1:]), (71, 70), (80, 80)], "a long, b long"
    )
    assert dict(connected_components(edges).collect()) == dict.fromkeys(
        range(1, 24), 0
    ) | {71: 70}
