"""Test Elias-Fano encoding, the trie and n-gram models against reference implementations."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lossrun.llm import queries
from lossrun.llm.lm.elias_fano import EliasFano
from lossrun.llm.lm.model import NgramModel
from lossrun.llm.lm.training import train_ngram_model
from lossrun.llm.lm.trie import Trie, build_trie
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_clashing_columns,
    split_words,
)
from tests.support import records

END_TOKEN = None


class ReferenceLanguageModel:
    """Dictionary-based model with the same smoothing, explicit normalisers and no rounding."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter()
        self.contexts = Counter()
        for ngram in (ngram for text in texts for ngram in self.ngrams(text)):
            self.counts.update(ngram[start:] for start in range(order))
            self.contexts.update(ngram[start:-1] for start in range(order))
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.n_tokens = self.contexts[()]

    def ngrams(self, text):
        tokens = (
            [END_TOKEN] * (self.order - 1) + split_words(text, fold=True) + [END_TOKEN]
        )
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def unigram(self, ngram):
        return (self.counts[ngram[-1:]] + 0.5) / (
            self.n_tokens + 0.5 * (len(self.vocabulary) + 1)
        )

    def probability(self, ngram):
        mass, total = self.unigram(ngram), 1.0
        for start in range(self.order - 1):
            unigram_probs = (
                self.counts[(word,)] / self.n_tokens for word in ngram[start:-1]
            )
            prior_strength = 4 * (1 + self.n_tokens * math.prod(unigram_probs)) ** 0.8
            mass += self.counts[ngram[start:]] / prior_strength
            total += self.contexts[ngram[start:-1]] / prior_strength
        return mass / total

    def assert_scored(self, row, text):
        ngrams = self.ngrams(text)
        assert row.n_tokens == len(ngrams)
        assert row.n_known == sum(ngram[-1:] in self.counts for ngram in ngrams)
        base_score = sum(math.log10(self.unigram(ngram)) for ngram in ngrams)
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        assert abs(row.score - score) <= len(ngrams) / 256 + 1e-9


def generate_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    vocabulary = ["The", "the", "of the", "a", *generate_words(random.Random(0), 300)]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return [" ".join(rng.choices(vocabulary, weights, k=i % 40)) for i in range(count)]


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1), max_size=200)] * 2)
def test_elias_fano_returns_values_and_successors(values, extra_targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        values + extra_targets, np.int64
    )
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()
    positions, is_equal = sequence.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


@pytest.mark.parametrize("order", [1, 3, 9])
def test_trie_finds_longest_suffix_and_is_compact(order):
    rng = np.random.default_rng(order)
    codes = np.append(np.arange(200), rng.integers(2**24, 2**63, 200))
    stored, queried = codes[np.minimum(rng.zipf(1.4, (2, order, 4000)), 400) - 1]
    encoded_trie = build_trie(stored, lambda ngrams, counts: -counts[-1])
    counts = Counter(
        tuple(ngram[:n]) for ngram in stored.T for n in range(1, order + 1)
    )
    expected = []
    for ngram in map(tuple, np.hstack([queried, stored]).T):
        depth = sum(ngram[:n] in counts for n in range(1, order + 1))
        expected.append([depth, -counts[ngram[:depth]], counts[ngram[:1]]])
    assert (
        Trie(encoded_trie).look_up(np.hstack([queried, stored])).T.tolist() == expected
    )
    assert encoded_trie.nbytes < 4 * len(counts) + 2000


@pytest.mark.parametrize("order, ngrams_per_shard", [(3, 150), (2, 600_000)])
def test_scores_match_reference_on_edge_cases(spark, order, ngrams_per_shard):
    train_texts = [*EDGE_CASE_TEXTS[:5], *generate_texts(1, 120), "la " * 200]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *generate_texts(2, 60), *train_texts[-9:]], start=-3
        )
    )
    train_docs = documents(spark, [(None, text) for text in train_texts])
    model = train_ngram_model(train_docs, order, ngrams_per_shard=ngrams_per_shard)
    docs = documents(spark, [*texts.items(), (30, texts[30]), (None, "a")])
    scores = model.score(with_clashing_columns(docs, "shard", "score")).collect()

    reference = ReferenceLanguageModel(train_texts, order)
    assert sorted(row.doc_id for row in scores) == sorted(texts)
    assert (model.n_tokens, model.n_types) == (
        reference.n_tokens,
        len(reference.vocabulary),
    )
    for row in scores:
        reference.assert_scored(row, texts[row.doc_id])
    context = ("of", "the")[1 - order :]
    all_tokens = [*reference.vocabulary, "unknown"]
    assert sum(
        reference.probability((*context, token)) for token in all_tokens
    ) == pytest.approx(1)


def test_saved_model_scores_are_independent_of_sharding(spark, tmp_path):
    train_docs, docs = (
        documents(spark, enumerate(generate_texts(seed, 80))) for seed in (1, 2)
    )
    model_dir = str(tmp_path / "a model")
    train_ngram_model(
        train_docs, folder=model_dir, frequent_words=20, ngrams_per_shard=100
    )
    scores = collect_by_id(NgramModel.load(spark, model_dir).score(docs))
    assert scores == collect_by_id(
        train_ngram_model(train_docs.coalesce(1), frequent_words=20).score(docs)
    )
    reference = ReferenceLanguageModel(generate_texts(1, 80), 1)
    for doc_id, text in enumerate(generate_texts(2, 80)):
        expected = sum(
            math.log10(reference.unigram(ngram)) for ngram in reference.ngrams(text)
        )
        assert scores[doc_id].base_score == pytest.approx(expected)
    with pytest.raises(FileExistsError):
        train_ngram_model(train_docs, folder=model_dir)


def test_training_and_scoring_handle_empty_input(spark):
    model = train_ngram_model(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert tuple(model.score(documents(spark, [(1, "a b")])).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
    )


def test_query_beats_unigram_baseline_on_held_out_documents(spark, medium_data):
    texts = {row["doc_id"]: row["text"] for row in records(medium_data, "documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    reference = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 3
    )
    rows = collect_by_id(queries.language_model_scores(spark, medium_data))
    assert rows.keys() == texts.keys()
    assert {doc_id for doc_id, row in rows.items() if row.held_out} == held_out
    assert {row.train_tokens for row in rows.values()} == {reference.n_tokens}
    for doc_id in held_out:
        reference.assert_scored(rows[doc_id], texts[doc_id])
    assert sum(rows[doc_id].score - rows[doc_id].base_score for doc_id in held_out) > 0
