"""Test the wavelet tree, FM-index and substring deduplication against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lossrun.llm import queries
from lossrun.llm.common.arrays import sizes_to_bounds
from lossrun.llm.dedup import substrings
from lossrun.llm.dedup.fm_index import FMIndex
from lossrun.llm.dedup.wavelet_tree import WaveletTree
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_clashing_columns,
    split_words,
)


def reference_substring_dedup(texts: dict, window: int) -> dict:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(window)
        }
        seen.update(ngrams)
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed
        )
        result[doc_id] = (remaining_words, len(words), len(removed))
    return result


def test_wavelet_tree_answers_rank_queries_and_is_compressed():
    rng = np.random.default_rng(0)
    symbols = np.unique(np.minimum(rng.zipf(1.6, 20_000), 3000), return_inverse=True)[1]
    tree = WaveletTree(symbols)
    query_symbols = rng.integers(0, symbols.max() + 1, 500)
    positions = rng.integers(0, 20_001, 500)
    expected = [
        np.count_nonzero(symbols[:end] == symbol)
        for symbol, end in zip(query_symbols, positions)
    ]
    assert tree.rank(query_symbols, positions[None])[0].tolist() == expected
    entropy = -np.log2(np.bincount(symbols)[symbols] / len(symbols)).mean()
    assert 8 * tree.nbytes / len(symbols) < entropy + 1.1 < np.log2(symbols.max())


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("aab", max_size=20), max_size=6),
    st.lists(st.text("aabc", max_size=25)),
)
def test_matching_statistics_match_brute_force(sources, query_texts):
    alphabet = "".join(sorted(set("".join(sources))))

    def encode(texts):
        symbols = np.array(
            [alphabet.find(letter) for letter in "".join(texts)], np.int32
        )
        return symbols, sizes_to_bounds(np.array(list(map(len, texts)), int))

    owners = np.arange(len(sources)) * 7 % 5 - 2
    index = FMIndex(*encode(sources), owners)
    lengths, matches = index.matching_statistics(*encode(query_texts))
    suffixes = [text[start:] for text in query_texts for start in range(len(text))]
    assert lengths.tolist() == [
        max(n for n in range(len(suffix) + 1) if suffix[:n] in "|".join(sources))
        for suffix in suffixes
    ]
    assert index.least_owners(matches[:, lengths >= 3], 3).tolist() == [
        min(owner for owner, source in zip(owners, sources) if suffix[:3] in source)
        for suffix, length in zip(suffixes, lengths)
        if length >= 3
    ]


@pytest.mark.parametrize("window, passages_per_anchor", [(50, 2000), (7, 2)])
def test_substring_dedup_matches_brute_force_on_edge_cases(
    spark, monkeypatch, window, passages_per_anchor
):
    monkeypatch.setattr(substrings, "PASSAGES_PER_ANCHOR", passages_per_anchor)
    rng = random.Random(window)
    shared = [
        generate_words(rng, size)
        for size in (window - 1, window, window + 1, 5 * window)
    ]
    synthetic = [
        *EDGE_CASE_TEXTS,
        "la " * 3000,
        "la " * 4000,
        "to fro " * window,
        "fro to " * window,
    ]
    for _ in range(40):
        parts = [generate_words(rng, rng.randint(0, 30)), *rng.choices(shared, k=2)]
        rng.shuffle(parts)
        words = [word for part in parts for word in part][rng.choice([0, 0, 3]) :]
        synthetic.append(
            "".join(word + rng.choice(["\n", " ", " \t"]) for word in words)
        )
    texts = dict(zip(rng.sample(range(-99, 99), len(synthetic)), synthetic))
    rows = [*texts.items(), *list(texts.items())[::9], (None, synthetic[-1])]
    docs = with_clashing_columns(documents(spark, rows), "repeats", "starts", "key")
    result = substrings.dedup_substrings(docs, window, counts_as="counts")

    expected = reference_substring_dedup(texts, window) | {
        None: reference_substring_dedup({0: synthetic[-1]}, window)[0]
    }
    assert result.columns == [*docs.columns, "counts"]
    result_rows = result.collect()
    actual = Counter(
        (row.doc_id, tuple(split_words(row.text)), *row.counts) for row in result_rows
    )
    assert actual == Counter((doc_id, *expected[doc_id]) for doc_id, _ in rows)
    assert all(
        row.text == dict(rows)[row.doc_id]
        for row in result_rows
        if not row.counts.n_removed
    )


def test_duplicate_spans_are_merged_and_report_earliest_source_document(spark):
    rows = [
        (1, "a b c d"),
        (2, "c d e f"),
        (3, "x a b c d e f y b c d"),
        (4, "p q r p q r"),
    ]
    spans = substrings.find_duplicate_spans(documents(spark, rows), window=3)
    assert sorted(map(tuple, spans.collect())) == [(3, 1, 6, 1), (3, 8, 3, 1)]


def test_empty_input_returns_no_rows(spark):
    assert substrings.dedup_substrings(documents(spark, [])).collect() == []
