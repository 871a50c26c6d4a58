"""Tests for tokenisation, hashing, bit vectors and the shared join helpers."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lossrun.llm.common import joins
from lossrun.llm.common.arrays import RollingHash
from lossrun.llm.common.bits import BitVector, pack_integers, unpack_integers, pack_bits
from lossrun.llm.common.words import Words, slice_batches
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, split_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aBÉ \t\n\x00\u00a0", max_size=40)), st.booleans())
def test_words_and_hashes_match_regex_tokeniser(texts, fold):
    expected = [split_words(text, fold) for text in texts]
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:], fold)
    flat_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.strings().to_pylist() == flat_words
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_word_and_window_hashes_do_not_collide():
    words = generate_words(random.Random(0), 50_000, "ab")
    words += ["abcdefgh12345678", "12345678abcdefgh"]
    word_hashes = Words(pa.array([" ".join(words)])).hashes()
    window_hashes = RollingHash(word_hashes).of(np.arange(len(words) - 2), 3)
    assert len(set(word_hashes.tolist())) == len(set(words))
    assert len(set(window_hashes.tolist())) == len(
        set(zip(words, words[1:], words[2:]))
    )


def test_slice_batches_preserves_rows():
    texts = [*EDGE_CASE_TEXTS, "long " * 1_000_000, *["short " * 100_000] * 8]
    batches = list(slice_batches([pa.record_batch({"text": texts})]))
    assert len(batches) > 2
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


@pytest.mark.parametrize("size", [0, 1, 64, 127, 128, 5000])
@pytest.mark.parametrize("density", [0.02, 0.5, 1.0])
def test_rank_and_select(size, density):
    bits = np.random.default_rng(size).random(size) < density
    vector = BitVector(pack_bits(bits))
    assert vector.rank(np.arange(size + 1)).tolist() == [0, *np.cumsum(bits)]
    assert (
        vector.select_one(np.arange(bits.sum())).tolist()
        == np.flatnonzero(bits).tolist()
    )
    assert (
        vector.select_zero(np.arange((~bits).sum())).tolist()
        == np.flatnonzero(~bits).tolist()
    )


@pytest.mark.parametrize("width", [0, 1, 7, 13, 56])
def test_packed_integers_round_trip(width):
    values = np.random.default_rng(width).integers(0, 2**width, 100)
    assert (
        unpack_integers(pack_integers(values, width), width, np.arange(100)) == values
    ).all()


@pytest.mark.parametrize("bitmap_words", [2**20, 2, 1])
def test_join_as_struct_matches_left_join_for_any_bitmap_size(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", bitmap_words)
    ids = [None, 2**62, *range(-150, 150)]
    lookup_df = spark.range(-150, 150, 3).select(
        F.col("id").alias("doc_id"), (-F.col("id")).alias("x")
    )
    rows = joins.join_as_struct(
        documents(spark, [(i, "") for i in ids]), lookup_df, "facts"
    ).collect()
    assert len(rows) == len(ids)
    assert {row.doc_id: row.facts.x for row in rows if row.facts} == {
        i: -i for i in range(-150, 150, 3)
    }
