"""Expressions for validating labels and probabilities and assigning processing lanes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossrun.functions.numbers import ColumnLike, column, holds
from lossrun.settings import LaneThresholds

AUTO_SETTLE, REVIEW, INVESTIGATE = LANES = ("auto-settle", "review", "investigate")
UNMATCHED = "unmatched"
SPECIALIST = "specialist"


def is_valid_label(value: ColumnLike) -> Column:
    return column(value).isin(0, 1)


def is_valid_probability(value: ColumnLike) -> Column:
    return column(value).between(0.0, 1.0)


def validate_label(value: ColumnLike) -> Column:
    """Return the label, failing the job on any value other than 0 or 1."""
    return _validate_column(value, is_valid_label(value), "labels must be 0/1")


def validate_probability(value: ColumnLike) -> Column:
    """Return the probability, failing the job if it is missing or outside [0, 1]."""
    return _validate_column(
        value, is_valid_probability(value), "probabilities must lie in [0, 1]"
    )


def label_error_reason(value: ColumnLike) -> Column:
    """Return the error code for an invalid label, or null if it is valid."""
    return F.when(F.isnull(value), "null_label").when(
        ~is_valid_label(value), "bad_label"
    )


def probability_error_reason(value: ColumnLike) -> Column:
    """Return the error code for an invalid probability, or null if it is valid."""
    is_missing = F.isnull(value) | F.isnan(value)
    return F.when(is_missing, "missing_prob").when(
        ~is_valid_probability(value), "bad_prob"
    )


def score_error_reasons(
    score: ColumnLike = "y_prob", label: ColumnLike = "y_true"
) -> Column:
    """Return an array of all error codes for a scored row, empty if the row is valid."""
    return F.array_compact(
        F.array(label_error_reason(label), probability_error_reason(score))
    )


def is_valid_scored_row(
    score: ColumnLike = "y_prob", label: ColumnLike = "y_true"
) -> Column:
    return is_valid_probability(score) & is_valid_label(label)


def lane(
    probability: ColumnLike, thresholds: LaneThresholds = LaneThresholds()
) -> Column:
    """Map a claim probability to its processing lane. Null stays null; out of range is an error."""
    return (
        F.when(F.isnull(probability), None)
        .when(validate_probability(probability) < thresholds.review_from, AUTO_SETTLE)
        .when(column(probability) < thresholds.investigate_from, REVIEW)
        .otherwise(INVESTIGATE)
    )


def _validate_column(value: ColumnLike, is_valid: Column, message: str) -> Column:
    value_str = F.coalesce(column(value).cast("string"), F.lit("null"))
    error = F.raise_error(F.concat(F.lit(f"{message}, found "), value_str))
    return F.when(holds(is_valid), column(value)).otherwise(error)
