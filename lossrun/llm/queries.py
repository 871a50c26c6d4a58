"""Queries that run each corpus operator on a full input table with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.llm.dedup.lines import dedup_lines
from lossrun.llm.dedup.near_duplicates import cluster_near_duplicates
from lossrun.llm.dedup.sketches import SimilarityConfig
from lossrun.llm.dedup.substrings import dedup_substrings
from lossrun.llm.lm.training import train_ngram_model
from lossrun.llm.mixing import cyclic_weights, plan_mix
from lossrun.llm.packing.sequences import pack_documents
from lossrun.llm.quality.fertility import FERTILITY_METRICS
from lossrun.llm.quality.language import fit_language_identifier, identify_language
from lossrun.llm.quality.rules import evaluate_quality
from lossrun.llm.quality.surface import SURFACE_COUNT_COLUMNS
from lossrun.llm.vector_search import (
    build_approximation_index,
    to_fixed_point,
    search_top_k,
)
from lossrun.llm.warc.archives import read_archives, resolve_revisits, write_archives
from lossrun.runtime import new_scratch_path

# Source weights cycle through 5, 2 and 1. The budget is 1.5x the corpus, with at most two epochs.
PRODUCTION_MIX_CONFIG = {
    "weights": cyclic_weights([5, 2, 1]),
    "budget": 1.5,
    "max_epochs": 2,
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document's text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return dedup_lines(docs, count_as="n_removed_lines")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a Jaccard similarity of at least 0.9 on three-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(3, 0.9)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, quality result and mean fertility across vocabularies."""
    metric_means = [_mean(name).alias(name) for name in FERTILITY_METRICS]
    reasons = F.array_join("reasons", ",").alias("reasons")
    results_df = evaluate_quality(read_corpus_table(spark, data_dir))
    return results_df.select(
        "doc_id",
        *SURFACE_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "script",
        *metric_means,
        reasons,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through compressed WARC archives and summarise each record."""
    archive_dir = new_scratch_path(spark)
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    summary_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = read_archives(spark, archive_dir).withColumns(summary_columns)
    records = records.select(
        "page_id", *summary_columns, "record_type", "record_id", "refers_to"
    )
    return resolve_revisits(records, ["page_id", *summary_columns]).select(
        "page_id",
        *(F.coalesce(f"original.{name}", name).alias(name) for name in summary_columns),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word windows and return each document's word counts and remaining-text digest."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), whitespace_pattern, " ")
    )
    deduped_df = dedup_substrings(docs, window=50, counts_as="counts")
    return deduped_df.select(
        "doc_id", "counts.*", F.sha2(normalized_text, 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1024 tokens and return each chunk's position."""
    return pack_documents(read_corpus_table(spark, data_dir))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by inner product for each id divisible by 50.

    Components are quantised in steps of 1/256.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = to_fixed_point(embeddings, 256, "vec_id", "embedding")
    return search_top_k(
        build_approximation_index(vectors),
        vectors.filter(F.col("vec_id") % 50 == 0),
        k=5,
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(2, n_folds=4)
    prediction = identify_language(fit_language_identifier(docs.filter(~held_out)))
    return docs.select("doc_id", held_out, prediction.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with a fifth held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(1, n_folds=5)
    model = train_ngram_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the production mix, with its source's target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_mix(read_corpus_table(spark, data_dir), **PRODUCTION_MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _mean(array_column: str) -> Column:
    return F.aggregate(array_column, F.lit(0.0), lambda acc, x: acc + x) / F.size(
        array_column
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")
