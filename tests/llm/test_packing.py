"""Test tokenization, genetic bin packing and the layout of packed sequences."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lossrun.llm import queries
from lossrun.llm.common import token_cache
from lossrun.llm.common.token_cache import vocabulary_path
from lossrun.llm.packing.genetic import Island, bin_count_lower_bound
from lossrun.llm.packing.islands import EvolutionConfig, pack_items
from lossrun.llm.packing.sequences import (
    SequenceFormat,
    assemble_sequences,
    pack_documents,
)
from lossrun.llm.packing.tokens import DocumentTokenizer
from lossrun.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import records

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000'.,1é世",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
]


@cache
def tokenizers(name: str = "byte_bpe_50k.json") -> tuple[Tokenizer, DocumentTokenizer]:
    reference = Tokenizer.from_file(vocabulary_path(name))
    reference.encode_special_tokens = True
    return reference, DocumentTokenizer(vocabulary_path(name))


def reference_token_ids(text: str | None) -> list[int]:
    return [*tokenizers()[0].encode(text or "", add_special_tokens=False).ids, 2]


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    residual_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in residual_capacities if free >= length), default=capacity
        )
        if best_fit < capacity:
            residual_capacities.remove(best_fit)
        residual_capacities.append(best_fit - length)
    return len(residual_capacities)


def generate_triplet_lengths(n_bins: int) -> list[int]:
    """Generate triplets that exactly fill ``n_bins`` bins of 1000; greedy packing needs more."""
    rng, lengths = random.Random(0), []
    for _ in range(n_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return lengths


def assert_valid_packing(chunks: list, rows: list[tuple], capacity: int) -> None:
    expected = Counter()
    for doc_id, text in rows:
        token_ids = reference_token_ids(text)
        for chunk_index, end in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            chunk_tokens = token_ids[max(end - capacity, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk_tokens)}I", *chunk_tokens))
            expected[
                doc_id,
                chunk_index,
                end - len(chunk_tokens),
                len(chunk_tokens),
                checksum,
            ] += 1
    assert Counter(tuple(chunk)[:5] for chunk in chunks) == expected
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6
    ),
    st.sampled_from(["byte_bpe_50k.json"] * 4 + ["word_bpe_49k.json"]),
)
def test_cached_tokenization_matches_whole_text_tokenization(texts, name):
    reference, cached = tokenizers(name)
    token_ids, bounds = cached.encode(pa.array(texts, pa.string()))
    assert [
        token_ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])
    ] == [reference.encode(text, add_special_tokens=False).ids for text in texts]


def test_tokenization_stays_correct_when_full_cache_resets(monkeypatch):
    monkeypatch.setattr(token_cache, "CACHE_BYTES", 100)
    for seed in range(3):
        text = " ".join(generate_words(random.Random(seed), 900))
        assert (
            tokenizers()[1].encode(pa.array([text]))[0].tolist()
            == reference_token_ids(text)[:-1]
        )


def test_bin_count_lower_bound_accounts_for_unusable_capacity():
    assert bin_count_lower_bound(np.array([5, 5, 5]), 10) == 2
    assert bin_count_lower_bound(np.array([7, 7, 7, 4, 4]), 10) == 4


def test_crossover_produces_valid_packings():
    island = Island(
        np.array(generate_triplet_lengths(20)), 1000, np.random.default_rng(0)
    )
    child, donor = island.founders(2)
    for _ in range(200):
        child, donor = island.cross(donor, child), child
        bin_loads = np.bincount(child, island.lengths)
        assert 0 < bin_loads.min() <= bin_loads.max() <= 1000


def test_island_model_beats_best_fit_decreasing_and_is_independent_of_partitioning(
    spark,
):
    lengths = generate_triplet_lengths(40)
    items = create_local_df(spark, enumerate(lengths), "item long, length long")
    packed, packed_after_repartition = (
        sorted(pack_items(df, ["item"], 1000, EvolutionConfig(children=200)).collect())
        for df in (items, items.repartition(5))
    )
    assert packed == packed_after_repartition
    assert (
        len({row.sequence_id for row in packed})
        < best_fit_decreasing(lengths, 1000) - 1
    )


def test_sequences_preserve_all_tokens_on_edge_cases(spark):
    rng = random.Random(0)
    sequence_format = SequenceFormat(capacity=64)
    synthetic = [" ".join(generate_words(rng, rng.randint(1, 50))) for _ in range(60)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *synthetic, " a" * 63, " a" * 64, " a" * 127])
    ]
    rows += [rows[20], rows[20], (None, "no id")]
    docs = with_clashing_columns(documents(spark, rows), "length", "offset", "piece")
    layout = pack_documents(
        docs, sequence_format, EvolutionConfig(pool_items=25)
    ).cache()
    chunks = layout.collect()
    assert_valid_packing(chunks, rows, 64)
    sequences = dict(
        assemble_sequences(docs, layout, sequence_format)[
            "sequence_id", "ids"
        ].collect()
    )
    layout.unpersist()
    token_ids = {doc_id: reference_token_ids(text) for doc_id, text in rows}
    for chunk in chunks:
        packed_tokens = sequences[chunk.sequence_id][chunk.offset :][: chunk.length]
        assert packed_tokens == token_ids[chunk.doc_id][chunk.start :][: chunk.length]


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_query_uses_no_more_sequences_than_best_fit_decreasing(spark, medium_data):
    chunks = queries.packed_sequences(spark, medium_data).collect()
    rows = [(doc["doc_id"], doc["text"]) for doc in records(medium_data, "documents")]
    assert_valid_packing(chunks, rows, 1024)
    n_greedy_bins = best_fit_decreasing([chunk.length for chunk in chunks], 1024)
    assert len({chunk.sequence_id for chunk in chunks}) <= n_greedy_bins
