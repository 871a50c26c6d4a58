"""Remove long word sequences that also occur in an earlier document, using an FM-index per shard.

Querying every shard with every document would be quadratic, so shards are partitioned by content:
each passage is routed by its anchor, which sends identical windows to the same shard. A shard
indexes its candidate source passages and queries that index with its candidate copies. Passages
with a unique anchor are never shuffled, and identical passages are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.llm.common.arrays import sizes_to_row_indices, run_bounds
from lossrun.llm.common.exchange import (
    Records,
    group_by_shard,
    find_duplicate_key_records,
    compute_shard_count,
)
from lossrun.llm.common.joins import (
    join_as_struct,
    materialize,
    unique_column_name,
    with_group_aggregates,
)
from lossrun.llm.common.words import Words, doc_id, slice_batches, total_text_bytes
from lossrun.llm.dedup.fm_index import UNKNOWN, FMIndex
from lossrun.llm.dedup.passages import (
    anchored_passages,
    single_windows,
    extract_span_texts,
    remove_spans,
)
from lossrun.operators.joins import join_salted

WORDS_PER_SHARD = 500_000

# Skew threshold: an anchor with more distinct passages would overload its shard, so its passages
# are split into single windows, which are distributed across all shards.
PASSAGES_PER_ANCHOR = 2_000

# Used to size the shuffle: the passage count is roughly this factor * text bytes / window length.
_PASSAGES_PER_WINDOW_BYTE = 0.4

_PASSAGE_KEY_COLUMNS = ("key", "fingerprint")


def find_duplicate_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Find the spans covered by word windows that also occur in an earlier document.

    Returns ``doc_id``, ``first_word`` (zero-based), ``n_words`` and ``source_doc_id``, the earliest
    document containing any of the windows. Overlapping and adjacent spans are merged. Words are
    compared without normalisation, and repeats within a single document are ignored.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    texts = docs.select(doc_id(), "text").dropna()
    n_passages = _PASSAGES_PER_WINDOW_BYTE * total_text_bytes(texts) / window
    occurrences = _find_candidate_passages(
        texts, partial(anchored_passages, window=window), n_passages
    )
    passages = _deduplicate_passages(occurrences)

    is_skewed = F.col("anchor_passages") > PASSAGES_PER_ANCHOR
    skewed = passages.filter(is_skewed)
    if n_skewed := skewed.agg(F.sum("n_places")).first()[0]:
        spans = join_salted(
            occurrences,
            skewed.select(*_PASSAGE_KEY_COLUMNS),
            _PASSAGE_KEY_COLUMNS,
            ["doc_id"],
            "inner",
        )
        windows = _find_candidate_passages(
            _with_spans(texts, spans),
            partial(single_windows, window=window),
            n_skewed * window,
        )
        occurrences = occurrences.union(windows)
        passages = passages.filter(~is_skewed).union(_deduplicate_passages(windows))

    matches = _find_window_matches(texts, passages, window)
    matched_occurrences = join_salted(
        occurrences, matches, _PASSAGE_KEY_COLUMNS, ["doc_id"], "inner"
    )
    return _merged(matched_occurrences.filter(F.col("source_doc_id") < F.col("doc_id")))


def dedup_substrings(
    docs: DataFrame, window: int = 50, counts_as: str | None = None
) -> DataFrame:
    """Return all rows of ``docs`` with the ``find_duplicate_spans`` spans removed from ``text``.

    Spans are detected on the original input, not on the text left after removal. Each word is
    removed with its trailing whitespace, all other bytes are preserved, and null text stays null.
    If set, ``counts_as`` names an added struct column with the input's word count (``n_words``)
    and the number of words removed (``n_removed``).

    Rows with the same id get the same text, and rows with a null id are unchanged. Other columns
    are preserved, texts may be of any length, and empty input produces empty output.
    """

    @F.arrow_udf("text string, n_words long, n_removed long")
    def remove_spans_udf(rows: pa.Array) -> pa.Array:
        batches = slice_batches([pa.RecordBatch.from_struct_array(rows)])
        return pa.concat_arrays([remove_spans(batch) for batch in batches])

    spans_by_doc = find_duplicate_spans(docs, window).groupBy("doc_id")
    span_arrays = spans_by_doc.agg(
        F.collect_list("first_word").alias("starts"),
        F.collect_list("n_words").alias("sizes"),
    )
    temp_name = unique_column_name(docs, "repeats")
    temp_col = F.col(temp_name)
    output_columns = {"text": F.when(F.isnotnull("text"), temp_col.text)}
    if counts_as:
        output_columns[counts_as] = temp_col.dropFields("text")
    udf_input = F.struct(
        "text", temp_col.starts.alias("starts"), temp_col.sizes.alias("sizes")
    )
    deduplicated = join_as_struct(docs, span_arrays, temp_name).withColumn(
        temp_name, remove_spans_udf(udf_input)
    )
    return deduplicated.withColumns(output_columns).drop(temp_name)


def _find_candidate_passages(
    texts: DataFrame,
    extract: Callable[[pa.RecordBatch], Records],
    expected_count: float,
) -> DataFrame:
    """Return one row per occurrence of each passage whose anchor appears more than once."""
    fields = {"fingerprint": "long", "start": "int", "size": "int"}
    duplicates = find_duplicate_key_records(texts, extract, fields, expected_count)
    return materialize(
        duplicates.select("doc_id", F.inline(F.arrays_zip("key", *fields)))
    )


def _deduplicate_passages(occurrences: DataFrame) -> DataFrame:
    """Keep the earliest occurrence of each passage, flagged as a candidate source, copy or both."""
    passages = materialize(
        occurrences.groupBy(*_PASSAGE_KEY_COLUMNS, "size").agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("start", "doc_id").alias("start"),
            F.max("doc_id").alias("latest"),
            F.count("*").alias("n_places"),
        )
    )
    anchor_aggregates = {
        "anchor_earliest": (F.min, "doc_id"),
        "anchor_latest": (F.max, "latest"),
        "anchor_passages": (F.sum, F.lit(1)),
    }
    role_flags = {
        "is_source": F.col("doc_id") < F.col("anchor_latest"),
        "is_copy": F.col("latest") > F.col("anchor_earliest"),
    }
    passages = with_group_aggregates(
        passages, ["key"], ["fingerprint"], anchor_aggregates
    ).withColumns(role_flags)
    return materialize(passages.filter(F.col("is_source") | F.col("is_copy")))


def _with_spans(texts: DataFrame, spans: DataFrame, *labels: str) -> DataFrame:
    """Return the documents that have spans, with ``starts``, ``sizes`` and ``labels`` arrays."""
    collected = F.collect_list(
        F.struct("start", "size", F.struct("doc_id", *labels).alias("label"))
    )
    span_arrays = spans.groupBy("doc_id").agg(
        collected.start.alias("starts"),
        collected["size"].alias("sizes"),
        collected.label.alias("labels"),
    )
    return join_as_struct(texts, span_arrays, "spans", "inner").select(
        "text", "spans.*"
    )


def _find_window_matches(
    texts: DataFrame, passages: DataFrame, window: int
) -> DataFrame:
    """Find each passage's runs of windows (``offset``, ``length``) with the same earliest source."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            labels = pa.RecordBatch.from_struct_array(batch["labels"].flatten())
            yield labels.append_column("text", extract_span_texts(batch))

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window)

    n_words = passages.agg(F.sum("size")).first()[0] or 0
    n_shards = compute_shard_count(texts.sparkSession, n_words, WORDS_PER_SHARD)
    spans = _with_spans(texts, passages, *_PASSAGE_KEY_COLUMNS, "is_source", "is_copy")
    passage_schema = spans.select(F.inline("labels"), "text").schema
    sharded = spans.mapInArrow(extract_passages, passage_schema).withColumn(
        "shard", F.pmod("key", n_shards).cast("int")
    )
    match_schema = (
        "key long, fingerprint long, offset long, length long, source_doc_id long"
    )
    return materialize(
        group_by_shard(sharded, n_shards).applyInArrow(search, match_schema)
    )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    sources = shard.filter(shard["is_source"])
    copies = shard.filter(shard["is_copy"])
    source_words = Words(sources["text"].combine_chunks())
    encoded = source_words.strings().dictionary_encode()
    index = FMIndex(
        encoded.indices.to_numpy(), source_words.bounds, sources["doc_id"].to_numpy()
    )

    query_words = Words(copies["text"].combine_chunks())
    symbols = (
        pc.index_in(query_words.strings(), encoded.dictionary)
        .fill_null(UNKNOWN)
        .to_numpy()
    )
    lengths, matches = index.matching_statistics(symbols, query_words.bounds)
    starts = np.flatnonzero(lengths >= window)
    source_doc_ids = index.least_owners(matches[:, starts], window)

    rows = sizes_to_row_indices(query_words.counts)[starts]
    runs = run_bounds(starts - np.arange(len(starts)), source_doc_ids, rows)
    run_starts = runs[:-1]
    return pa.table(
        {name: copies[name].take(rows[run_starts]) for name in _PASSAGE_KEY_COLUMNS}
        | {
            "offset": starts[run_starts] - query_words.bounds[rows[run_starts]],
            "length": np.diff(runs) + window - 1,
            "source_doc_id": source_doc_ids[run_starts],
        }
    )


def _merged(matches: DataFrame) -> DataFrame:
    start = F.col("start") + F.col("offset")
    spans = matches.withColumns({"start": start, "end": start + F.col("length")})
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("stretch", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "stretch")
        .agg(
            F.min("start").alias("first_word"),
            (F.max("end") - F.min("start")).alias("n_words"),
            F.min("source_doc_id").alias("source_doc_id"),
        )
        .drop("stretch")
    )
