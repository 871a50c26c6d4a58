"""Test water-filling against hand-computed values and sampling against per-source targets."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lossrun.llm import queries
from lossrun.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
    water_fill,
)
from lossrun.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
    split_words,
)
from tests.support import to_sorted_pandas, records


@pytest.mark.parametrize(
    "budget, expected",
    [
        (0.02, {"Z": 10, "a": 4, "\uffff": 2, "\U0001f600": 0, None: 4}),
        (1.5, {"Z": 20, "a": 200, "\uffff": 500, "\U0001f600": 0, None: 780}),
        (3.0, {"Z": 20, "a": 200, "\uffff": 1000, "\U0001f600": 0, None: 780}),
    ],
)
def test_water_fill_redistributes_excess_until_no_source_exceeds_cap(
    spark, budget, expected
):
    sizes = [(None, 390), ("a", 100), ("\U0001f600", 0), ("\uffff", 500), ("Z", 10)]
    assign_weights = cyclic_weights([5, 2, 1])
    sources = assign_weights(
        create_local_df(spark, sizes, "source string, source_size long")
    )
    targets = {
        row.source: row.target for row in water_fill(sources, budget, 2).collect()
    }
    assert targets == pytest.approx(expected)


def test_sampling_meets_targets_and_depends_only_on_seed(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 5000,
        *("w " * rng.randint(1, 60) for _ in range(400)),
    ]
    rows = [
        (i, text, ["hot", "hot", "cold", None][i % 4]) for i, text in enumerate(texts)
    ]
    docs = documents(spark, [*rows, rows[30], (None, "w", "hot")], ", source string")
    weights = named_weights({"hot": 3, None: 4}, default=1)
    plan = to_sorted_pandas(plan_mix(docs, weights), "doc_id")
    assert plan["size"].tolist() == [len(split_words(text)) for text in texts]
    for _, group in plan.groupby("source", dropna=False):
        assert (
            abs((group["size"] * group["copies"]).sum() - group["target"].max()) <= 10
        )
        assert group["copies"].max() - group["copies"].min() == 1
    assert plan.equals(
        to_sorted_pandas(plan_mix(docs.repartition(7), weights), "doc_id")
    )
    assert not plan.equals(to_sorted_pandas(plan_mix(docs, weights, seed=1), "doc_id"))


def test_mix_sources_repeats_and_drops_whole_rows(spark):
    rows = [
        (1, "a b", "twice"),
        (2, None, "twice"),
        (3, "a b", "never"),
        (4, "a b", "once"),
    ]
    docs = with_clashing_columns(
        documents(spark, rows, ", source string"), "copies", "size"
    )
    mixed = mix_sources(docs, named_weights({"twice": 9, "once": 1}), max_epochs=2)
    assert mixed.columns == docs.columns
    assert Counter((row.doc_id, row.copies) for row in mixed.collect()) == {
        (1, "copies"): 2,
        (2, "copies"): 2,
        (4, "copies"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            documents(spark, [], ", source string"), cyclic_weights([1])
        ).collect()
        == []
    )


def test_query_allocates_full_budget_within_caps(spark, medium_data):
    mix = to_sorted_pandas(queries.source_mix(spark, medium_data), "doc_id")
    sizes = {
        doc["doc_id"]: len(split_words(doc["text"]))
        for doc in records(medium_data, "documents")
    }
    assert dict(zip(mix["doc_id"], mix["size"])) == sizes
    assert (mix["taken"] <= 2 * mix["size"]).all()
    sources = mix.groupby("source").agg({"taken": "sum", "target": "max"})
    assert sources["target"].sum() == pytest.approx(1.5 * sum(sizes.values()))
    assert sources["taken"].tolist() == pytest.approx(
        sources["target"].tolist(), rel=0.01
    )
