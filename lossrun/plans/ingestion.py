"""Build and incrementally update the analytical table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.columns import (
    ANALYTICAL_COLUMNS,
    CLAIM_TOTAL_COLUMNS,
    POLICY_COLUMNS,
    TARGET_COLUMNS,
)
from lossrun.operators import portfolio
from lossrun.operators.quality import without_policy
from lossrun.plans import inputs
from lossrun.runtime import run_in_parallel
from lossrun.sources.extract import mark_superseded, parse_feed
from lossrun.sources.keyed_table import KeyedTable
from lossrun.sources.store import Store
from lossrun.sources.tables import read_table


def analytical_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the shared analytical table: policies with claim totals and the four targets.

    The table has one row per policy. The targets are the claim indicator, frequency (claims per
    year), severity (cost per claim) and pure premium (loss per year). Orphan claims are excluded.
    """
    stored_df = Store(spark, output_dir).write(
        "analytical_table", inputs.build_analytical_table(spark, data_dir)
    )
    return stored_df.select(*ANALYTICAL_COLUMNS)


def ingest_policy_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw policy extracts into a typed table, keeping the latest valid line per policy.

    All other lines are retained, either stored as superseded or quarantined with a reason.
    """
    lines = read_table(spark, data_dir, "extract_lines")
    return _store_policy_feed(lines, Store(spark, output_dir))


def extract_to_analytical_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an analytical table from raw policy and claim extracts and return its targets.

    Malformed lines and claims with no matching policy in the extract are quarantined.
    """
    store = Store(spark, output_dir)
    lines = read_table(spark, data_dir, "extract_lines")
    policies, claims = run_in_parallel(
        spark,
        [
            lambda: _store_policy_feed(lines, store),
            lambda: _store_claim_feed(lines, store),
        ],
    )
    stored_tables = store.write_all(
        {
            "extract_analytical_table": lambda: portfolio.analytical_table(
                policies, claims
            ),
            "quarantine/extract_claims": lambda: without_policy(
                claims, policies, "line_id"
            ),
        }
    )
    analytical_df = stored_tables["extract_analytical_table"]
    return analytical_df.select(
        "id_pol", "claim_nb", "exposure", *CLAIM_TOTAL_COLUMNS, *TARGET_COLUMNS
    )


def policy_changes_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge policy updates, inserts and deletes into the stored analytical table.

    The first run against an output directory initialises the table. Each run then upserts only the
    changed policies. Changes may be late, duplicated or split across arbitrary batches. Changes of
    an unknown kind are quarantined.
    """
    store = Store(spark, output_dir)
    target_table = KeyedTable(store.child("corrected_analytical_table"), ["id_pol"])
    if not target_table.exists():
        target_table.upsert(
            portfolio.init_change_tracking(
                inputs.build_analytical_table(spark, data_dir)
            )
        )
    changes = read_table(spark, data_dir, "policy_changes")
    invalid_changes = changes.filter(~portfolio.is_valid_change_kind()).distinct()
    KeyedTable(store.child("quarantine/policy_changes"), ["change_id"]).upsert(
        invalid_changes.withColumn("reason", F.lit("unknown_change_kind"))
    )
    claims = read_table(spark, data_dir, "claim_amounts")
    target_table.upsert(
        portfolio.build_policy_upserts(target_table.read(), changes, claims)
    )
    return (
        target_table.read()
        .filter(~F.col("deleted"))
        .select(*ANALYTICAL_COLUMNS, "last_change_id")
    )


def _store_policy_feed(lines: DataFrame, store: Store) -> DataFrame:
    feed = parse_feed(lines, "policy")
    policy_versions = mark_superseded(feed.accepted)
    latest_policies = portfolio.clean_policies(
        policy_versions.filter(~F.col("superseded"))
    )
    stored_tables = store.write_all(
        {
            "extract_policies": lambda: latest_policies.select(*POLICY_COLUMNS),
            "superseded_policy_lines": lambda: policy_versions.filter(
                "superseded"
            ).drop("superseded"),
            "quarantine/policy_lines": lambda: feed.rejected,
        }
    )
    return stored_tables["extract_policies"]


def _store_claim_feed(lines: DataFrame, store: Store) -> DataFrame:
    feed = parse_feed(lines, "claim")
    store.write("quarantine/claim_lines", feed.rejected)
    return store.write("extract_claims", feed.accepted)
