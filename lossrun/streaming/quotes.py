"""Streaming validation and scoring of quote requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.columns import CATEGORICAL_RATING_COLUMNS, RATING_COLUMNS
from lossrun.functions.features import categoricals_as_strings
from lossrun.functions.numbers import holds
from lossrun.models.production import ASSESSMENT_COLUMNS
from lossrun.operators.joins import join_lookup
from lossrun.operators.reshape import unpivot_columns
from lossrun.plans import inputs
from lossrun.runtime import materialise
from lossrun.settings import DEFAULTS, Settings
from lossrun.sources.keyed_table import KeyedTable
from lossrun.sources.percentile_table import PercentileTable
from lossrun.sources.store import Store
from lossrun.sources.tables import read_table, stream_table
from lossrun.streaming.consumer import consume

# Inclusive ranges for the entry form's numeric fields, in validation order.
FORM_LIMITS = {
    "driv_age": (18, 100),
    "veh_age": (0, 30),
    "bonus_malus": (50, 350),
    "exposure": (0, 1),
    "density": (1, 30_000),
}

ASSESSED_SCHEMA = (
    "quote_id bigint, cal_prob double, severity double, expected_loss double, lane string, "
    "portfolio_pct double"
)
REJECTED_SCHEMA = "quote_id bigint, failed_column string"

_OPTION_COLUMNS = ("column_name", "value")


def stream_quote_assessment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Score valid quotes with the saved models and rank them against the portfolio.

    A quote is valid if its numeric fields are within the entry form's limits and its categories
    exist in the portfolio. Other quotes are rejected with the name of the first invalid column.
    The first run on an output directory stores the portfolio's categories and score distribution,
    which batches use as read-only lookup tables.
    """
    store = Store(spark, output_dir).child("quote_assessment")
    models = inputs.load_production_models(spark, data_dir, settings.lanes)
    category_table = KeyedTable(store.child("options"), _OPTION_COLUMNS)
    if not store.has("ranks"):
        policies_df = read_table(spark, data_dir, "policies")
        category_table.upsert(_unpivot_categories(policies_df).distinct(), revision=0)
        PercentileTable.write(
            store, "ranks", models.assess(policies_df), "claim_margin"
        )
    percentile_table = PercentileTable(store, "ranks")

    def assess_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_df = materialise(with_failed_column(batch_df, category_table))
        is_valid = F.isnull("failed_column")
        store.append_batch("rejected", batch_id, checked_df.filter(~is_valid))
        scored_df = models.assess(checked_df.filter(is_valid))
        scored_df = scored_df.select("quote_id", "claim_margin", *ASSESSMENT_COLUMNS)
        ranked_df = percentile_table.rank(scored_df, "claim_margin", ["quote_id"])
        store.append_batch("assessed", batch_id, ranked_df.drop("claim_margin"))

    requests_df = stream_table(
        spark, data_dir, "quote_requests", ["quote_id", *RATING_COLUMNS]
    )
    consume(requests_df, "quote_id", store, assess_batch, every)
    return store.read_batches("rejected", REJECTED_SCHEMA).unionByName(
        store.read_batches("assessed", ASSESSED_SCHEMA), allowMissingColumns=True
    )


def with_failed_column(quotes_df: DataFrame, category_table: KeyedTable) -> DataFrame:
    """Add ``failed_column``: the first column to fail its range or category check, or null."""
    range_checks = [
        F.when(~holds(F.col(name).between(*limits)), name)
        for name, limits in FORM_LIMITS.items()
    ]
    unpivoted_df = _unpivot_categories(quotes_df, "quote_id")
    matched_df = join_lookup(
        unpivoted_df,
        category_table.rows_for(unpivoted_df),
        _OPTION_COLUMNS,
        ["quote_id"],
        "inner",
    )
    matched_df = matched_df.groupBy("quote_id").agg(
        F.collect_list("column_name").alias("known")
    )
    category_checks = [
        F.when(~holds(F.array_contains("known", name)), name)
        for name in CATEGORICAL_RATING_COLUMNS
    ]
    failed_column = F.coalesce(*range_checks, *category_checks).alias("failed_column")
    return quotes_df.join(matched_df, "quote_id", "left").select(
        *quotes_df.columns, failed_column
    )


def _unpivot_categories(df: DataFrame, *id_columns: str) -> DataFrame:
    return unpivot_columns(
        df, categoricals_as_strings(CATEGORICAL_RATING_COLUMNS), keep=id_columns
    ).dropna()
