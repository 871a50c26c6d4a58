"""Quality rules based on tokeniser fertility.

Low-quality text tokenises differently from prose: markup and gibberish need more tokens per
character, broken encodings fall back to raw bytes, and spam repeats a few tokens. Typical values
vary by language, so a band of accepted values is fitted on the corpus for each language, with
per-script bands as a fallback.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.llm.common.arrays import to_list_array
from lossrun.llm.common.joins import materialize, exclude_documents
from lossrun.llm.common.memory import with_memory_release
from lossrun.llm.common.token_cache import vocabulary_path
from lossrun.llm.common.words import Words, doc_id, slice_batches, sanitize_text
from lossrun.llm.quality.fertility import FERTILITY_METRICS, FertilityScorer
from lossrun.llm.quality.surface import (
    SURFACE_COUNT_COLUMNS,
    NO_SCRIPT,
    ScriptDetector,
    compute_surface_counts,
)
from lossrun.operators.joins import join_lookup


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting low-quality documents.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` percent
    of them in repeated three-word windows. A band extends ``fence`` interquartile ranges beyond the
    quartiles. That margin is at least ``min_margin`` times the median for characters per token, and
    at least ``min_share_margin`` for the two metrics that range from 0 to 1. Fitting a band
    requires at least ``min_band_texts`` distinct texts.
    """

    vocabularies: tuple[str, ...] = (
        "piece_bpe_32k.model",
        "byte_bpe_multi_50k.tiktoken",
    )
    vocabulary_dir: str | None = None
    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 2.0
    min_margin: float = 0.2
    min_share_margin: float = 0.05
    min_band_texts: int = 20


DEFAULT_RULES = QualityRules()


def compute_quality_metrics(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return each row's ids, script, surface counts and per-vocabulary fertility metrics.

    The ``lang`` column of ``docs`` is optional.
    """
    paths = [vocabulary_path(name, rules.vocabulary_dir) for name in rules.vocabularies]

    def compute_batch_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scorer = FertilityScorer(paths)
        detector = ScriptDetector()
        for batch in slice_batches(batches):
            words = Words(batch["text"])
            counts = compute_surface_counts(words)
            bounds = np.arange(len(batch) + 1) * len(paths)
            metrics = scorer.measure(words, counts["word_chars"])
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "text_hash", "lang")}
                | {"script": detector.scripts(batch["text"]), **counts}
                | {
                    name: to_list_array(values.ravel(), bounds)
                    for name, values in metrics.items()
                }
            )

    lang = (
        (F.col("lang") if "lang" in docs.columns else F.lit(None))
        .cast("string")
        .alias("lang")
    )
    schema_fields = [
        "doc_id long, text_hash long, lang string, script string",
        *(f"{name} long" for name in SURFACE_COUNT_COLUMNS),
        *(f"{name} array<double>" for name in FERTILITY_METRICS),
    ]
    texts = docs.select(
        doc_id(), F.xxhash64("text").alias("text_hash"), lang, sanitize_text()
    )
    return texts.mapInArrow(
        with_memory_release(compute_batch_metrics), ", ".join(schema_fields)
    )


def fit_quality_bands(
    metrics_df: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Fit the accepted range, ``low`` to ``high``, for each ``measure`` and ``vocabulary``.

    Bands are fitted for each ``scope`` ("lang" or "script") and ``name`` with enough texts. All
    documents that pass the base rules are used, but texts are deduplicated first so that a large
    group of duplicates cannot skew the distribution.
    """
    scope_structs = [
        F.struct(F.lit(scope).alias("scope"), F.col(scope).alias("name"))
        for scope in ("lang", "script")
    ]
    texts = metrics_df.filter(~_fails_base_rules(rules)).select(
        "text_hash", "lang", "script", *FERTILITY_METRICS
    )
    band_keys = ["scope", "name", "measure", "vocabulary"]
    # Rounding limits each band to a few thousand distinct values, regardless of document count.
    histogram = (
        texts.distinct()
        .select(F.inline(F.array(*scope_structs)), *FERTILITY_METRICS)
        .filter(F.isnotnull("name"))
        .unpivot(["scope", "name"], list(FERTILITY_METRICS), "measure", "values")
        .select("*", F.posexplode("values").alias("vocabulary", "value"))
        .groupBy(*band_keys, (F.rint(F.col("value") * 1000) / 1000).alias("value"))
        .count()
    )
    quartiles = histogram.groupBy(band_keys).agg(
        F.percentile("value", [0.25, 0.5, 0.75], F.col("count")).alias("quartiles"),
        F.sum("count").alias("n_texts"),
    )
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    metric = F.col("measure")
    margin_floor = F.when(metric == "chars_per_token", rules.min_margin * median)
    margin = F.greatest(
        rules.fence * (q3 - q1), margin_floor.otherwise(rules.min_share_margin)
    )
    # A low fallback share or a high token entropy does not indicate poor quality.
    low = F.when(metric == "fallback_share", 0.0).otherwise(q1 - margin)
    high = F.when(metric == "token_entropy", 1.0).otherwise(q3 + margin)
    return quartiles.filter(F.col("n_texts") >= rules.min_band_texts).select(
        *band_keys, "n_texts", low.alias("low"), high.alias("high")
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES, bands: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``compute_quality_metrics`` with ``base_failed``, ``reasons`` and ``kept``.

    ``reasons`` lists the metrics outside their band, plus "no_letters" for a text with no script.
    ``bands`` can come from ``fit_quality_bands`` on a trusted corpus; by default they are fitted on
    ``docs``. A document whose language is null or has no bands falls back to its script's bands,
    and skips the band checks if those are missing too. Null and empty texts fail the base rules.
    Each row is evaluated independently, including duplicates and rows without an id. Other columns
    are ignored, texts can be of any length, and empty input returns no rows.
    """
    metrics_df = materialize(compute_quality_metrics(docs, rules))
    bands = materialize(
        fit_quality_bands(metrics_df, rules) if bands is None else bands
    )
    band_list = F.collect_list(F.struct("measure", "vocabulary", "low", "high"))
    joined_df = metrics_df
    for scope in ("lang", "script"):
        grouped_bands = bands.filter(F.col("scope") == scope).groupBy(
            F.col("name").alias(scope)
        )
        lookup = grouped_bands.agg(band_list.alias(f"{scope}_bands"))
        joined_df = join_lookup(joined_df, lookup, [scope], ["doc_id", "text_hash"])

    def is_out_of_range(band: Column) -> Column:
        values = F.coalesce(
            *(F.when(band.measure == name, F.col(name)) for name in FERTILITY_METRICS)
        )
        return ~F.get(values, band.vocabulary).between(band.low, band.high)

    failed_metrics = F.filter(
        F.coalesce("lang_bands", "script_bands", F.array()), is_out_of_range
    )["measure"]
    no_letters = F.when(F.col("script") == NO_SCRIPT, "no_letters")
    reasons = F.array_sort(
        F.array_compact(F.array_union(failed_metrics, F.array(no_letters)))
    )
    results_df = joined_df.select(
        *metrics_df.drop("text_hash").columns,
        _fails_base_rules(rules).alias("base_failed"),
        reasons.alias("reasons"),
    )
    return results_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("reasons") == 0)
    )


def filter_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Drop the rows of ``docs`` whose id ``evaluate_quality`` rejects, preserving all columns."""
    return exclude_documents(docs, evaluate_quality(docs, rules).filter(~F.col("kept")))


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (n_words < rules.min_words) | too_repetitive
