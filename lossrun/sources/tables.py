"""Schemas and batch and streaming readers for the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lossrun.files import SharedPath
from lossrun.runtime import scan_parquet, get_size_limit

RATING_FIELDS = (
    "exposure double, area string, veh_power int, veh_age double, driv_age double, "
    "bonus_malus double, veh_brand string, veh_gas string, density double, region_code string"
)
POLICY_FIELDS = f"id_pol bigint, claim_nb int, {RATING_FIELDS}"

SCHEMAS = {
    "policies": f"{POLICY_FIELDS}, start_date date",
    "claim_amounts": "id_pol bigint, claim_amount double",
    "extract_lines": "line_id bigint, file_name string, feed string, raw_line string",
    "policy_changes": (
        "change_id bigint, id_pol bigint, changed_at timestamp_ntz, change_kind string, "
        f"claim_nb int, {RATING_FIELDS}"
    ),
    "claim_filings": (
        "filing_id bigint, id_pol bigint, filed_at timestamp_ntz, received_at timestamp_ntz, "
        "claim_amount double, narrative string"
    ),
    "fraud_reviews": "filing_id bigint, fraud_prob double, is_fraud int",
    "model_scores": (
        "score_id bigint, id_pol bigint, model_name string, scored_at timestamp_ntz, "
        "received_at timestamp_ntz, holdout string, y_prob double, y_true int, exposure double"
    ),
    "tariff_predictions": (
        "id_pol bigint, freq_glm double, freq_boosted double, sev_glm double, sev_boosted double"
    ),
    "reserve_estimates": "id_pol bigint, p50 double, p75 double, p95 double",
    "quote_requests": f"quote_id bigint, requested_at timestamp_ntz, {RATING_FIELDS}",
    "model_trees": (
        "tree_id bigint, model_name string, "
        "splits array<struct<feature: string, threshold: double, categories: array<string>>>, "
        "leaf_values array<double>, leaf_weights array<bigint>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return scan_parquet(
        spark,
        _get_validated_schema(spark, data_dir, name),
        get_table_path(data_dir, name),
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str]
) -> DataFrame:
    """Stream the given columns of a table, picking up files added to its directory."""
    path = get_table_path(data_dir, name)
    schema = _get_validated_schema(spark, data_dir, name)
    reader = spark.readStream.schema(StructType([schema[column] for column in columns]))
    reader = reader.option("maxFilesPerTrigger", get_size_limit(spark, "filesPerBatch"))
    if SharedPath(spark, path).is_folder():
        return reader.parquet(path)
    # The file source only accepts directories and globs, so match a single file with a glob.
    return reader.parquet(get_table_path(data_dir, f"{{{name}}}"))


def _get_validated_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """Return the declared schema. Raise on missing columns, which Spark would fill with nulls."""
    schema = StructType.fromDDL(SCHEMAS[name])
    try:
        actual_columns = spark.read.parquet(get_table_path(data_dir, name)).columns
    except AnalysisException as error:
        # Treat a directory with no data files yet as an empty table.
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return schema
        raise
    missing_columns = [
        column for column in schema.names if column not in actual_columns
    ]
    if missing_columns:
        raise ValueError(f"table {name} lacks the columns {missing_columns}")
    return schema


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
