"""Parse raw lines from CSV feeds into typed rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lossrun.functions.numbers import parse_number
from lossrun.runtime import materialise
from lossrun.sources.tables import POLICY_FIELDS, SCHEMAS

FEED_SCHEMAS = {"policy": POLICY_FIELDS, "claim": SCHEMAS["claim_amounts"]}
POLICY_NUMBER_PATTERN = r"\A[0-9]{1,18}\z"
LINEAGE_COLUMNS = ("line_id", "file_name")


@dataclass(frozen=True)
class ParsedFeed:
    """Accepted and rejected rows of one feed, both with source file and line lineage columns."""

    accepted: DataFrame
    rejected: DataFrame


def parse_feed(lines: DataFrame, feed: str) -> ParsedFeed:
    """Parse a feed's raw lines against its declared schema.

    The files do not use quoting, so every comma is a delimiter. Blank lines, headers and lines
    with the wrong field count or an invalid policy number are rejected with a reason. Any other
    numeric field that fails to parse becomes null without rejecting the line.
    """
    schema = StructType.fromDDL(FEED_SCHEMAS[feed])
    field_exprs = {
        name: F.trim(F.get("_fields", index)) for index, name in enumerate(schema.names)
    }
    reject_reason = (
        F.when(F.trim("raw_line") == "", "blank_line")
        .when(F.col("id_pol") == "id_pol", "header")
        .when(F.size("_fields") != len(schema), "wrong_field_count")
        .when(~F.col("id_pol").rlike(POLICY_NUMBER_PATTERN), "bad_policy_number")
    )
    is_rejected = F.isnotnull("reason")
    # Parsing is the expensive step, so materialise it once for all downstream tables.
    parsed = materialise(
        lines.filter(F.col("feed") == feed)
        .withColumn("_fields", F.split("raw_line", ",", len(schema) + 1))
        .withColumns(field_exprs)
        .withColumn("reason", reject_reason)
        .withColumn("raw_line", F.when(is_rejected, F.col("raw_line")))
        .select(
            *LINEAGE_COLUMNS, "feed", "reason", "raw_line", *map(_cast_field, schema)
        )
    )
    return ParsedFeed(
        accepted=parsed.filter(~is_rejected).select(*LINEAGE_COLUMNS, *schema.names),
        rejected=parsed.filter(is_rejected).drop(*schema.names),
    )


def mark_superseded(policy_lines: DataFrame) -> DataFrame:
    """Add a ``superseded`` flag that is true when a later line has the same policy ID."""
    latest_line_ids = policy_lines.groupBy("id_pol").agg(
        F.max("line_id").alias("line_id")
    )
    # Use the unique line ID as the join key to avoid skew from policies with many duplicates.
    latest_flags = latest_line_ids.select("line_id", F.lit(False).alias("superseded"))
    return policy_lines.join(latest_flags, "line_id", "left").fillna(
        {"superseded": True}
    )


def _cast_field(field: StructField) -> Column:
    raw_col = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return F.nullif(raw_col, F.lit("")).alias(field.name)
    numeric_col = raw_col if field.name == "id_pol" else parse_number(raw_col)
    return numeric_col.try_cast(field.dataType).alias(field.name)
