"""Test the suffix array and line deduplication against brute-force implementations."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from lossrun.llm.dedup import suffix_array as arrays
from lossrun.llm.dedup.lines import dedup_lines, find_duplicate_line_runs
from lossrun.runtime import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns


def reference_line_dedup(texts: dict, min_lines: int, min_chars: int) -> dict:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        non_blank = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\v\f\r"))
        ]
        deleted = set()
        for start, (_, first_line) in enumerate(non_blank):
            for length in {min_lines, 1 if len(first_line) >= min_chars else min_lines}:
                line_numbers, run = zip(*non_blank[start : start + length])
                if len(run) == length and run in seen:
                    deleted.update(range(line_numbers[0], line_numbers[-1] + 1))
                elif len(run) == length:
                    seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        )
        result[doc_id] = (text and deduped_text, len(deleted))
    return result


def test_suffix_and_lcp_arrays_match_naive_sort(spark, monkeypatch):
    monkeypatch.setattr(arrays, "LARGE_BUCKET", 4)
    rng = random.Random(1)
    sequences = [rng.choices([1, 1, 1, 2, 3], k=rng.randint(1, 14)) for _ in range(20)]
    sequences += [[1] * 15, [1, 2, 99, 1, 2], sequences[0]]
    rows = [
        (doc, pos, value)
        for doc, seq in enumerate(sequences)
        for pos, value in enumerate(seq)
    ]
    symbols = create_local_df(spark, rows, "doc_id long, pos int, symbol long")
    suffixes = arrays.build_suffix_array(symbols, ["symbol"])

    expected = {
        (doc, pos): tuple(takewhile(lambda value: value != 99, sequences[doc][pos:]))
        for doc, pos, value in rows
        if value != 99
    }
    sorted_suffixes = sorted(expected.values())
    assert {(row.doc_id, row.pos): row.rank for row in suffixes.collect()} == {
        location: sorted_suffixes.index(suffix) for location, suffix in expected.items()
    }
    distinct_suffixes = sorted(set(sorted_suffixes))
    assert {
        row.rank: row.lcp for row in arrays.build_lcp_array(suffixes).collect()
    } == {
        sorted_suffixes.index(suffix): len(os.path.commonprefix([previous, suffix]))
        for previous, suffix in zip([(), *distinct_suffixes], distinct_suffixes)
    }


def test_line_dedup_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(2)
    lines = ["a", "b", " b\r", "c", "", " ", "a made-up footer of some length"]
    synthetic = [
        "\n".join(rng.choices([*lines, f"own {i}"], k=rng.randint(1, 8)))
        for i in range(60)
    ]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *synthetic, synthetic[3], EDGE_CASE_TEXTS[6]], start=-5
        )
    )
    rows = [*texts.items(), (10, texts[10]), (None, synthetic[3])]
    docs = with_clashing_columns(
        documents(spark, rows), "deleted", "pos", "line", "rank"
    )
    result = dedup_lines(docs, min_lines=3, count_as="n_deleted")

    expected = reference_line_dedup(texts, 3, 20) | {None: (synthetic[3], 0)}
    assert result.columns == [*docs.columns, "n_deleted"]
    actual = Counter(
        map(tuple, result["doc_id", "text", "n_deleted", "deleted"].collect())
    )
    assert actual == Counter(
        (doc_id, *expected[doc_id], "deleted") for doc_id, _ in rows
    )


def test_duplicate_runs_are_maximal_and_report_source_document(spark):
    rows = [(1, "x\na\nb\nc\ny"), (2, "z\n\na\n\nb\nc"), (3, "a\nb\nc\nw"), (4, "c\nv")]
    assert sorted(
        map(tuple, find_duplicate_line_runs(documents(spark, rows)).collect())
    ) == [
        (2, 2, 5, 3, 3, 1),
        (3, 0, 2, 3, 3, 1),
    ]


def test_line_shared_by_all_documents_is_deduplicated_within_jvm(spark, monkeypatch):
    footer = "a made-up footer of some length"
    docs = documents(spark, [(i, f"own {i}\n{footer}") for i in range(300)])
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    for attr_name in ("mapInArrow", "mapInPandas", "toArrow", "toPandas", "rdd"):
        monkeypatch.setattr(type(docs), attr_name, None)
    expected = {i: f"own {i}" for i in range(1, 300)} | {0: f"own 0\n{footer}"}
    assert dict(dedup_lines(docs)["doc_id", "text"].collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        dedup_lines(documents(spark, []).withColumn("extra", F.lit(1))).collect() == []
    )


def test_rejects_zero_min_lines(spark):
    with pytest.raises(ValueError, match="min_lines"):
        dedup_lines(documents(spark, []), min_lines=0)
