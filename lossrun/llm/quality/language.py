"""Word-based language identification with backoff to progressively shorter character n-grams.

The cost of an in-vocabulary word is its negative log frequency in each language. A word unseen in
every language gets the mean cost of its known n-grams, at the longest length that has any. The
language with the lowest mean cost per word is predicted (Jauhiainen, Linden and Jauhiainen,
"HeLI, a word-based backoff method for language identification", 2016).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.llm.common.arrays import (
    RollingHash,
    sizes_to_bounds,
    concat_ranges,
    row_sums,
)
from lossrun.llm.common.joins import materialize
from lossrun.llm.common.words import (
    Words,
    texts_to_code_points,
    iter_slice_bounds,
    sanitize_text,
)
from lossrun.operators.joins import join_lookup

UNDETERMINED_LANGUAGE = "und"

# Backoff level for whole words; every other level equals its n-gram length.
WORD_LEVEL = 0

# Cost of a feature unseen in a language, equivalent to a frequency of one in ten million.
UNSEEN_FEATURE_PENALTY = 7.0

# Models are broadcast, so any with more rows than this are rejected.
MAX_MODEL_ROWS = 4_000_000

# Maximum number of (word, language) costs held in memory at a time.
_MAX_CELLS_PER_BATCH = 1_000_000


def fit_language_identifier(
    labelled_df: DataFrame,
    texts_per_language: int = 5_000,
    max_ngram: int = 5,
    min_frequency: float = 2e-6,
) -> DataFrame:
    """Fit a model on ``text`` and ``lang`` columns, ignoring rows with a null ``lang``.

    Each language is hash-sampled down to about ``texts_per_language`` rows at most, then
    deduplicated. Features below ``min_frequency`` are pruned and handled by backoff, which limits
    the model to ``1 / min_frequency`` rows per language and level. Words are lower-cased runs of
    letters and marks, padded with a space on each side.

    Returns the model as a DataFrame of ``lang``, ``level``, ``feature`` and ``cost``.
    """
    labelled_df = labelled_df.select(F.col("lang").cast("string"), "text").dropna()
    sample_rates = labelled_df.groupBy("lang").agg(
        (texts_per_language / F.count("*")).alias("share")
    )
    uniform_hash = F.pmod(F.xxhash64("text"), 2**30) / 2**30
    sample = join_lookup(labelled_df, sample_rates, ["lang"], ["text"]).where(
        uniform_hash < F.col("share")
    )
    word_counts = materialize(
        sample.distinct()
        .select(
            "lang",
            F.explode(F.split(_normalize_letters(sanitize_text()), " ")).alias("word"),
        )
        .where(F.col("word") != "")
        .groupBy("lang", F.concat(F.lit(" "), "word", F.lit(" ")).alias("feature"))
        .count()
    )

    length = F.length("feature")
    ngram_counts = (
        word_counts.repartition(
            labelled_df.sparkSession.sparkContext.defaultParallelism
        )
        .withColumn(
            "level", F.explode(F.sequence(F.lit(1), F.least(length, F.lit(max_ngram))))
        )
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), length - F.col("level") + 1))
        )
        .groupBy(
            "lang", "level", F.substr("feature", "start", "level").alias("feature")
        )
        .agg(F.sum("count").alias("count"))
        .where(F.col("feature") != " ")
    )
    counts = materialize(
        ngram_counts.unionByName(word_counts.withColumn("level", F.lit(WORD_LEVEL)))
    )
    totals = counts.groupBy("lang", "level").agg(F.sum("count").alias("total"))
    frequency = F.col("count") / F.col("total")
    return (
        join_lookup(counts, totals, ["lang", "level"], ["feature"])
        .where(frequency >= min_frequency)
        .select("lang", "level", "feature", (-F.log10(frequency)).alias("cost"))
    )


def identify_language(model: DataFrame, text_column: str = "text") -> Column:
    """Predict a ``lang`` and ``score`` struct per text with a ``fit_language_identifier`` model.

    The score is between 0 and 1 and increases with the top language's margin and the word count.
    Ties go to the language that sorts first. Null texts and texts without letters get ``und`` and
    0, as does every text if the model is empty.
    """
    broadcast_tables = model.sparkSession.sparkContext.broadcast(
        _build_lookup_tables(model)
    )

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _BackoffScorer(*broadcast_tables.value)
        for texts in batches:
            predictions = [
                scorer.identify(texts[start:end])
                for start, end in iter_slice_bounds(texts)
            ]
            yield pa.concat_arrays(predictions or [scorer.identify(texts)])

    cleaned = sanitize_text(text_column)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it in downstream filters.
    identify_udf = identify.asNondeterministic()
    return identify_udf(F.when(cleaned.rlike(r"\p{L}"), _normalize_letters(cleaned)))


def _normalize_letters(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"[^a-z \p{L}\p{M}]+", " "))


def _build_lookup_tables(
    model: DataFrame,
) -> tuple[list[str], dict[int, tuple[np.ndarray, ...]]]:
    """Return the languages and, per level, a table from feature hash to (language, cost) entries."""
    model = materialize(model)
    if model.count() > MAX_MODEL_ROWS:
        raise ValueError(
            f"a model may have {MAX_MODEL_ROWS:,} rows; fit with a higher frequency"
        )
    rows = model.toArrow()
    languages = sorted(rows["lang"].unique().to_pylist())
    levels = {}
    for level in rows["level"].unique().to_pylist():
        level_rows = rows.filter(pc.equal(rows["level"], level))
        code_points, bounds = texts_to_code_points(
            level_rows["feature"].combine_chunks()
        )
        hashes = RollingHash(code_points).of(bounds[:-1], np.diff(bounds))
        order = np.argsort(hashes)
        features, sizes = np.unique(hashes, return_counts=True)
        lang_ids = pc.index_in(level_rows["lang"], pa.array(languages)).to_numpy()
        levels[level] = (
            features,
            sizes_to_bounds(sizes),
            lang_ids[order],
            level_rows["cost"].to_numpy()[order],
        )
    return languages, levels


class _BackoffScorer:
    """Scores texts against a model's hashed lookup tables inside a Spark task."""

    def __init__(
        self, languages: list[str], levels: dict[int, tuple[np.ndarray, ...]]
    ) -> None:
        self.n_languages = len(languages)
        self.names = pa.array([*languages, UNDETERMINED_LANGUAGE])
        backoff_order = sorted(levels, key=lambda level: (level != WORD_LEVEL, -level))
        self.levels = {
            n: (pd.Index(levels[n][0]), *levels[n][1:]) for n in backoff_order
        }

    def identify(self, texts: pa.Array) -> pa.StructArray:
        words = Words(texts)
        lang_ids = np.full(len(texts), self.n_languages)
        scores = np.zeros(len(texts))
        if self.n_languages:
            has_words = words.counts > 0
            totals = self._total_costs(words)[has_words]
            # Words are not independent, so assume evidence grows with the square root of the word count.
            margins = (totals - totals.min(axis=1)[:, None]) / np.sqrt(
                words.counts[has_words, None]
            )
            lang_ids[has_words] = totals.argmin(axis=1)
            scores[has_words] = 1 / np.power(10.0, -margins).sum(axis=1)
        return pa.StructArray.from_arrays(
            [self.names.take(lang_ids), scores], ["lang", "score"]
        )

    def _total_costs(self, words: Words) -> np.ndarray:
        strings = words.strings()
        batch_size = max(1, _MAX_CELLS_PER_BATCH // self.n_languages)
        totals = np.zeros((len(words.counts), self.n_languages))
        for start in range(0, len(words), batch_size):
            batch = strings[start : start + batch_size].dictionary_encode()
            costs = self._word_costs(batch.dictionary)[batch.indices.to_numpy()]
            totals += row_sums(costs, np.clip(words.bounds - start, 0, len(batch)))
        return totals

    def _word_costs(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's cost per language, from the first backoff level with a matching feature."""
        code_points, bounds = texts_to_code_points(
            pc.binary_join_element_wise("", words, "", " ")
        )
        hasher = RollingHash(code_points)
        costs = np.full((len(words), self.n_languages), UNSEEN_FEATURE_PENALTY)
        unmatched = np.arange(len(words))
        for level, (
            features,
            entry_bounds,
            lang_ids,
            entry_costs,
        ) in self.levels.items():
            starts = bounds[unmatched]
            lengths = bounds[unmatched + 1] - bounds[unmatched]
            if level == WORD_LEVEL:
                word_idx = unmatched
                hashes = hasher.of(starts, lengths)
            else:
                counts = np.maximum(lengths - level + 1, 0)
                word_idx = unmatched.repeat(counts)
                hashes = hasher.of(concat_ranges(starts, counts), level)
            feature_idx = features.get_indexer(hashes)
            word_idx = word_idx[feature_idx >= 0]
            feature_idx = feature_idx[feature_idx >= 0]
            n_matches = np.bincount(word_idx, minlength=len(words))
            n_entries = entry_bounds[feature_idx + 1] - entry_bounds[feature_idx]
            entries = concat_ranges(entry_bounds[feature_idx], n_entries)
            word_idx = word_idx.repeat(n_entries)
            cost_reductions = (
                UNSEEN_FEATURE_PENALTY - entry_costs[entries]
            ) / n_matches[word_idx]
            np.subtract.at(
                costs.ravel(),
                word_idx * self.n_languages + lang_ids[entries],
                cost_reductions,
            )
            unmatched = unmatched[n_matches[unmatched] == 0]
        return costs
