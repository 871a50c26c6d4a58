"""Test text statistics, tokenizer fertility and verdicts against plain Python and labelled data."""

from __future__ import annotations

import base64
import math
import random
import re
from collections import Counter

import pytest
import sentencepiece

from lossrun.llm import queries
from lossrun.llm.common.token_cache import vocabulary_path
from lossrun.llm.quality.rules import (
    filter_quality,
    evaluate_quality,
    compute_quality_metrics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_clashing_columns,
    split_words,
)
from tests.support import records

GREEK_LETTERS = "αειοκλμνρτ"


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def get_quality_counts(row) -> tuple[int, ...]:
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )


def generate_prose(rng: random.Random, n_words: int) -> str:
    words = (
        "the of and to in that was for with from house river small morning people walked under "
        "between because never found water light garden window other years long while before after "
        "table friend letter city road spoke heard early green field night door child began every"
    ).split()
    return " ".join(rng.choices(words, k=n_words))


def test_metrics_match_reference_on_edge_cases(spark):
    synthetic = [
        "a b c\na b c\n \n \na b c \n<#>",
        "a a a a",
        generate_prose(random.Random(0), 120),
    ]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *synthetic, "a b c", "a b c", "word\n" * 100_000])
    )
    rows = collect_by_id(compute_quality_metrics(documents(spark, texts.items())))
    assert {doc_id: get_quality_counts(row) for doc_id, row in rows.items()} == {
        doc_id: reference_quality_counts(text) for doc_id, text in texts.items()
    }
    assert (rows[0].script, rows[0].chars_per_token, rows[3].script) == (
        "None",
        [0, 0],
        "Latin",
    )

    model = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path("piece_bpe_32k.model")
    )
    for doc_id in (5, 8, 10):
        ids = model.encode(" ".join(split_words(texts[doc_id])))
        entropy = -sum(
            n / len(ids) * math.log(n / len(ids)) for n in Counter(ids).values()
        )
        assert rows[doc_id].chars_per_token[0] == pytest.approx(
            rows[doc_id].word_chars / len(ids)
        )
        assert rows[doc_id].fallback_share[0] == pytest.approx(
            sum(model.is_byte(ids)) / len(ids)
        )
        assert rows[doc_id].token_entropy[0] == pytest.approx(
            entropy / math.log(len(ids))
        )


def test_thresholds_are_per_language_and_unaffected_by_duplicates(spark):
    rng = random.Random(1)
    english = [
        (doc_id, generate_prose(rng, 60 + 40 * doc_id), "en") for doc_id in range(40)
    ]
    greek = [
        (doc_id, " ".join(generate_words(rng, 99, GREEK_LETTERS)), "el")
        for doc_id in range(100, 140)
    ]
    # Synthetic texts, deliberately corrupted for this test.
    base64_text = " ".join(
        base64.b64encode(rng.randbytes(9)).decode() for _ in range(80)
    )
    garbled = " ".join(
        f"{word}{chr(0xA000 + i)}" for i, word in enumerate(english[1][1].split())
    )
    spam = " ".join(f"buy buy {word}" for word in sorted(set(english[9][1].split())))
    low_quality = {
        200: (base64_text, "chars_per_token"),
        201: (garbled, "fallback_share"),
        202: (spam, "token_entropy"),
        203: (" ".join(map(str, range(60))), "no_letters"),
        204: (greek[0][1], "chars_per_token"),
    }
    rows = [
        *english,
        *greek,
        *((doc_id, text, "en") for doc_id, (text, _) in low_quality.items()),
    ]
    rows += [(doc_id, base64_text, "en") for doc_id in range(300, 400)]
    rows += [
        (500, greek[1][1], None),
        (501, english[1][1], "rare"),
        (502, base64_text, None),
    ]
    verdicts = collect_by_id(evaluate_quality(documents(spark, rows, ", lang string")))
    kept_ids = {doc_id for doc_id, row in verdicts.items() if row.kept}
    assert kept_ids == {*range(40), *range(100, 140), 500, 501}
    assert all(
        reason in verdicts[doc_id].reasons
        for doc_id, (_, reason) in low_quality.items()
    )


def test_filter_preserves_columns_and_duplicate_rows(spark):
    rng = random.Random(2)
    valid_text = " ".join(generate_words(rng, 50))
    short_text = valid_text.rpartition(" ")[0]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, valid_text),
        (20, valid_text),
        (21, short_text),
        (None, ""),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "kept", "dropped", "script", "n_words"
    )
    filtered = filter_quality(docs)
    assert filtered.columns == docs.columns
    assert Counter(row.doc_id for row in filtered.collect()) == {20: 2, None: 1}


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_query_keeps_documents_labelled_high_quality(spark, medium_data):
    rows = collect_by_id(queries.quality_verdicts(spark, medium_data))
    for doc in records(medium_data, "documents"):
        row = rows[doc["doc_id"]]
        assert get_quality_counts(row) == reference_quality_counts(doc["text"])
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    confusion_matrix = Counter(
        (label["quality"], rows[label["doc_id"]].kept)
        for label in records(medium_data, "labels")
        if not rows[label["doc_id"]].base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 0
