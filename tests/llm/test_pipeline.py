"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from lossrun.runtime import materialise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.llm.test_packing import assert_valid_packing

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


def test_stages_remove_injected_defects_and_keep_clean_documents(spark):
    rng = random.Random(0)
    clean = {i: " ".join(generate_words(rng, 150)) for i in range(100, 140)}
    footer = "a made-up footer that two pages share"
    texts = (
        dict(enumerate(EDGE_CASE_TEXTS))
        | clean
        | {i: f"{clean[i]}\n{footer}" for i in (100, 101)}
    )
    exact_dup_id, near_dup_id = 200, 201
    texts |= {exact_dup_id: clean[102], near_dup_id: f"{clean[103]} edited"}
    rows = [(i, text, None, ["a", "b", None][i % 3], None) for i, text in texts.items()]
    docs = with_clashing_columns(
        documents(spark, rows, EXTRA_COLUMNS_DDL), "dropped", "deleted", "copies"
    )

    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialise(stage(spark, docs, ""))
        stage_outputs.append(docs.collect())
    filtered, text_deduped, near_deduped, mixed, chunks = stage_outputs

    assert {row.doc_id for row in filtered} == {*clean, exact_dup_id, near_dup_id}
    expected = clean | {i: texts[i] for i in (100, near_dup_id)}
    assert {row.doc_id: row.text for row in text_deduped} == expected
    assert all(row.n_chars == len(row.text) for row in text_deduped)
    assert sorted(row.doc_id for row in near_deduped) == sorted(clean)
    assert len(mixed) == 60
    assert max(Counter(row.doc_id for row in mixed).values()) == 2
    assert_valid_packing(chunks, [(row.doc_id, row.text) for row in mixed], 1024)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, [], EXTRA_COLUMNS_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
