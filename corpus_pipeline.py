"""Pipeline that turns raw documents into a packed training sequence layout.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, regardless
of their names. Texts are never truncated, ties are broken by the smaller ``doc_id``, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.llm.common.joins import materialize
from lossrun.llm.common.words import WORD_PATTERN
from lossrun.llm.dedup.lines import dedup_lines
from lossrun.llm.dedup.near_duplicates import drop_near_duplicates
from lossrun.llm.mixing import mix_sources
from lossrun.llm.packing.sequences import pack_documents
from lossrun.llm.quality.rules import filter_quality
from lossrun.llm.queries import PRODUCTION_MIX_CONFIG, read_corpus_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or tokenise atypically for their language.

    Null and empty texts are dropped. Documents with a null ``lang`` are evaluated by script.
    Duplicate rows are kept or dropped together, and rows with a null id pass through.
    """
    return filter_quality(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents with no words left.

    Null and empty texts are therefore dropped. Duplicate rows get the same text, rows with a null
    id keep all their lines, and ``n_chars`` is recomputed.
    """
    deduped_df = dedup_lines(docs).filter(F.col("text").rlike(WORD_PATTERN))
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster.

    Clusters use a Jaccard similarity threshold of 0.8 on five-word shingles. Null or empty texts
    and rows with a null id never match and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; upsampled copies keep their id.

    A null source is treated as a separate source, and a null text has zero words. Duplicate rows
    are sampled together, and rows with a null id are dropped.
    """
    return mix_sources(docs, **PRODUCTION_MIX_CONFIG)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of all rows, including duplicates, into sequences of at most 1024 tokens.

    A null or empty text becomes a single end token. Rows with a null id are packed as usual.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("sequence_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materialising each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
