"""Tests for language identification: parity with a Python reference and held-out accuracy."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lossrun.llm import queries
from lossrun.llm.quality.language import fit_language_identifier, identify_language
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import records

# Three synthetic languages with different alphabets.
ALPHABETS = {"aa": "aaeklmst", "bb": "aeeioklré", "cc": "аеклмa"}
LEVELS = (0, 5, 4, 3, 2, 1)


def features(word: str, level: int) -> list[str]:
    padded = f" {word} "
    ngrams = [padded[start : start + level] for start in range(len(padded) - level + 1)]
    return [ngram for ngram in ngrams if ngram != " "] if level else [padded]


def extract_alphabetic_words(text: str | None) -> list[str]:
    return [word.lower() for word in re.findall(r"[^\W\d_]+", text or "")]


def build_reference_identifier(train_rows: list[tuple]):
    counts = defaultdict(Counter)
    for _, text, lang in train_rows:
        for word in extract_alphabetic_words(text):
            for level in LEVELS:
                counts[lang, level].update(features(word, level))

    def compute_cost(lang, level, feature):
        lang_counts = counts[lang, level]
        return (
            -math.log10(lang_counts[feature] / lang_counts.total())
            if feature in lang_counts
            else 7.0
        )

    def compute_word_costs(word):
        for level in LEVELS:
            ngrams = features(word, level)
            if known_ngrams := [
                g for g in ngrams if any(g in counts[lang, level] for lang in ALPHABETS)
            ]:
                return [
                    np.mean(
                        [compute_cost(lang, level, ngram) for ngram in known_ngrams]
                    )
                    for lang in ALPHABETS
                ]
        return [7.0] * len(ALPHABETS)

    def predict(text):
        if not (words := extract_alphabetic_words(text)):
            return "und", 0.0
        total_costs = np.sum(list(map(compute_word_costs, words)), axis=0)
        odds = 10 ** ((total_costs.min() - total_costs) / math.sqrt(len(words)))
        return list(ALPHABETS)[total_costs.argmin()], pytest.approx(1 / odds.sum())

    return predict


def test_predictions_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    train_rows = [
        (
            doc_id,
            " ".join(generate_words(rng, 25, ALPHABETS[lang])).title() + ", 12!",
            lang,
        )
        for doc_id, lang in enumerate([*ALPHABETS] * 6)
    ]
    ignored_rows = [(None, "zzz", None), (99, None, "aa"), train_rows[0]]
    model = fit_language_identifier(
        documents(spark, train_rows + ignored_rows, ", lang string")
    )
    unseen_texts = [
        " ".join(generate_words(rng, 2, alphabet))
        for alphabet in [*ALPHABETS.values()] * 9
    ]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "12 + 3", "zzz", *unseen_texts, train_rows[1][1]])
    )
    docs_df = with_clashing_columns(documents(spark, texts.items()), "lang", "score")
    predictions = collect_by_id(docs_df.withColumn("found", identify_language(model)))
    reference_predict = build_reference_identifier(train_rows)
    assert {doc_id: tuple(row.found) for doc_id, row in predictions.items()} == {
        doc_id: reference_predict(text) for doc_id, text in texts.items()
    }


def test_training_sample_is_bounded_per_language(spark):
    words = sorted(set(generate_words(random.Random(1), 600)))
    rows = [
        (doc_id, word, "small" if doc_id < 5 else "large")
        for doc_id, word in enumerate(words)
    ]
    model = fit_language_identifier(
        documents(spark, rows, ", lang string"), texts_per_language=50
    )
    n_words = Counter(row.lang for row in model.filter("level = 0").collect())
    assert n_words["small"] == 5
    assert 25 < n_words["large"] < 75


def test_empty_model_predicts_undetermined(spark):
    prediction = identify_language(
        fit_language_identifier(documents(spark, [], ", lang string"))
    )
    assert documents(spark, []).select(prediction).collect() == []
    assert tuple(documents(spark, [(1, "word")]).select(prediction).first()[0]) == (
        "und",
        0.0,
    )


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    predictions = collect_by_id(queries.predicted_languages(spark, medium_data))
    is_correct = []
    for doc in records(medium_data, "documents"):
        row = predictions[doc["doc_id"]]
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1
        is_correct += [row.lang_pred == doc["lang"]] * row.held_out
    assert np.mean(is_correct) > 0.95
