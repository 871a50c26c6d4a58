"""Deduplication of repeated runs of lines, using only built-in Spark functions.

Each document is converted to a sequence of line ids. The LCP intervals of a suffix array over these
sequences identify the maximal repeated runs. Only the first occurrence of each run is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrun.llm.common.joins import join_as_struct, unique_column_name
from lossrun.llm.common.words import WHITE_SPACE, doc_id
from lossrun.llm.dedup.suffix_array import (
    POSITION_COLUMNS,
    build_lcp_array,
    find_lcp_intervals,
    build_suffix_array,
)
from lossrun.operators.joins import join_salted


def find_duplicate_line_runs(
    docs_df: DataFrame, min_lines: int = 2, min_chars: int = 20
) -> DataFrame:
    """Find runs of lines that also start earlier in the same document or in an earlier one.

    A run must have at least ``min_lines`` lines, or be a single line of at least ``min_chars``
    characters, since shorter lines repeat by chance. Text is split on newlines, and lines are
    trimmed and compared by a 96-bit hash. Blank lines are skipped.

    Returns ``doc_id``, ``first_line`` and ``last_line`` (zero-based, including blank lines),
    ``n_lines`` (excluding blank lines), ``n_places`` (occurrences in the corpus) and
    ``source_doc_id`` (the document with the first occurrence). Runs may overlap but are never
    nested.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    suffixes_df = build_suffix_array(_hash_lines(docs_df), ["line_hash", "line_check"])
    intervals_df = find_lcp_intervals(build_lcp_array(suffixes_df), [1, min_lines])
    is_long_run = F.col("length") >= min_lines
    intervals_df = intervals_df.withColumn(
        "length", F.when(is_long_run, F.col("length")).otherwise(1)
    )
    by_rank_df = intervals_df.groupBy("rank").agg(
        F.collect_list(F.struct("*")).alias("intervals")
    )

    def is_duplicate(interval: Column) -> Column:
        is_long_enough = (interval.depth == min_lines) | (F.col("n_chars") >= min_chars)
        return is_long_enough & (interval.first < F.struct(*POSITION_COLUMNS))

    # Structs are compared field by field, so the maximum is the deepest interval.
    deepest_interval = F.array_max(F.filter("intervals", is_duplicate))
    positions_df = join_salted(
        suffixes_df.drop("ranks"), by_rank_df, ["rank"], POSITION_COLUMNS
    )
    positions_df = positions_df.select(
        *POSITION_COLUMNS, "line", deepest_interval.alias("repeat")
    )

    doc_window = Window.partitionBy("doc_id").orderBy("pos")
    run_end = F.col("pos") + F.col("repeat.length") - 1
    prev_max_end = F.max(run_end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs_df = (
        positions_df.filter(F.isnotnull("repeat"))
        .withColumn("is_maximal", run_end > F.nvl(prev_max_end, F.lit(-1)))
        .filter("is_maximal")
        .select(
            "doc_id", run_end.alias("pos"), F.col("line").alias("first_line"), "repeat"
        )
    )
    return runs_df.join(
        suffixes_df.select(*POSITION_COLUMNS, "line"), list(POSITION_COLUMNS)
    ).select(
        "doc_id",
        "first_line",
        F.col("line").alias("last_line"),
        F.col("repeat.length").alias("n_lines"),
        "repeat.n_places",
        F.col("repeat.first.doc_id").alias("source_doc_id"),
    )


def dedup_lines(
    docs_df: DataFrame,
    min_lines: int = 2,
    min_chars: int = 20,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the runs found by ``find_duplicate_line_runs`` from each document's ``text``.

    Blank lines inside a run are removed with it; everything else is preserved byte for byte. A
    fully duplicated document is kept with empty text, and null text stays null. If ``count_as`` is
    set, a column of that name is added with the number of deleted lines.

    Rows with the same id get the same text, and rows with a null id are unchanged. Other columns
    are preserved, texts may be of any length, and empty input produces empty output.
    """
    run_line_numbers = F.sequence("first_line", "last_line")
    deletions_df = (
        find_duplicate_line_runs(docs_df, min_lines, min_chars)
        .groupBy("doc_id")
        .agg(
            F.array_distinct(F.flatten(F.collect_list(run_line_numbers))).alias("lines")
        )
    )
    struct_col = unique_column_name(docs_df, "deleted")
    deleted_indices = F.col(struct_col).lines

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), deleted_indices
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    deduped_text = F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0]
    updates = {
        "text": F.when(deleted_indices.isNull(), F.col("text")).otherwise(deduped_text)
    }
    if count_as:
        updates[count_as] = F.nvl(F.array_size(deleted_indices), F.lit(0)).cast("long")
    return (
        join_as_struct(docs_df, deletions_df, struct_col)
        .withColumns(updates)
        .drop(struct_col)
    )


def _hash_lines(docs_df: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its length and hashes.

    ``pos`` is the index among non-blank lines, and ``line`` is the index among all lines.
    """
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.struct(
            i.alias("no"), F.btrim(line, F.lit(WHITE_SPACE)).alias("text")
        ),
    )
    non_blank_lines = F.posexplode(
        F.filter(numbered_lines, lambda line: line.text != "")
    ).alias("pos", "line")
    return (
        docs_df.filter(F.isnotnull("doc_id"))
        .select(doc_id(), non_blank_lines)
        .select(
            *POSITION_COLUMNS,
            F.col("line.no").alias("line"),
            F.length("line.text").alias("n_chars"),
            F.xxhash64("line.text").alias("line_hash"),
            F.hash("line.text").alias("line_check"),
        )
    )
